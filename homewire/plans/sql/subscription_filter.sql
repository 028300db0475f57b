-- default filters zigbee2mqtt/+ and zigbee2mqtt/+/availability
WITH t AS (SELECT *, string_split(topic, '/') AS p FROM mqtt_messages)
SELECT seq, ts, topic, payload FROM t
WHERE p[1] = 'zigbee2mqtt' AND (len(p) = 2 OR (len(p) = 3 AND p[3] = 'availability'))
