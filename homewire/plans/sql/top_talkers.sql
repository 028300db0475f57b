WITH m AS (SELECT DISTINCT seq, topic, octet_length(payload) AS n FROM mqtt_messages),
t AS (SELECT *, string_split(topic, '/') AS p FROM m),
d AS (
  SELECT p[2] AS device, count(*) AS n_messages, sum(n) AS n_bytes FROM t
  WHERE len(p) >= 2 AND p[1] = 'zigbee2mqtt' AND p[2] <> 'bridge' AND (len(p) = 2 OR p[3] = 'availability')
  GROUP BY 1
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_messages DESC) AS INTEGER) AS rank FROM d)
SELECT device, n_messages, n_bytes, rank FROM r WHERE rank <= 20
