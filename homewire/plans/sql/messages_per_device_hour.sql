WITH m AS (SELECT DISTINCT seq, ts, topic, octet_length(payload) AS n FROM mqtt_messages WHERE ts IS NOT NULL),
t AS (SELECT *, string_split(topic, '/') AS p FROM m)
SELECT p[2] AS device, CASE WHEN len(p) = 2 THEN 'state' ELSE 'availability' END AS kind,
  timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour,
  count(*) AS n_messages, sum(n) AS n_bytes
FROM t
WHERE len(p) >= 2 AND p[1] = 'zigbee2mqtt' AND p[2] <> 'bridge' AND (len(p) = 2 OR p[3] = 'availability')
GROUP BY ALL
