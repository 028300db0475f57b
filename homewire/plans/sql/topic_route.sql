WITH t AS (SELECT *, string_split(topic, '/') AS p FROM mqtt_messages)
SELECT seq, ts, topic, payload, p[2] AS device,
  CASE WHEN len(p) = 2 THEN 'state' ELSE 'availability' END AS kind
FROM t
WHERE len(p) >= 2 AND p[1] = 'zigbee2mqtt' AND p[2] <> 'bridge'
  AND (len(p) = 2 OR p[3] = 'availability')
