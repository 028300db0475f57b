WITH t AS (SELECT *, string_split(topic, '/') AS p FROM mqtt_messages)
SELECT seq, topic, CAST(octet_length(payload) AS INTEGER) AS n_bytes FROM t
WHERE p[1] = 'zigbee2mqtt' AND (len(p) = 2 OR (len(p) = 3 AND p[3] = 'availability'))
