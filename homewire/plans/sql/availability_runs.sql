WITH m AS (SELECT DISTINCT seq, ts, topic, payload FROM mqtt_messages),
t AS (SELECT *, string_split(topic, '/') AS p, try(decode(payload)) AS txt FROM m),
a AS (
  SELECT seq, ts, p[2] AS device, trim(txt, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS online FROM t
  WHERE len(p) >= 3 AND p[1] = 'zigbee2mqtt' AND p[2] <> 'bridge' AND p[3] = 'availability' AND txt IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN lag(online) OVER w IS NOT DISTINCT FROM online AND lag(seq) OVER w IS NOT NULL THEN 0 ELSE 1 END AS is_start
  FROM a WINDOW w AS (PARTITION BY device ORDER BY seq)
),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY device ORDER BY seq) AS run_no FROM s),
r AS (
  SELECT device, run_no, arg_min_null(online, seq) AS online, min(seq) AS start_seq, arg_min_null(ts, seq) AS start_ts,
    count(*) AS n_events
  FROM g GROUP BY device, run_no
)
SELECT device, online, start_seq, start_ts, n_events,
  lead(start_seq) OVER (PARTITION BY device ORDER BY start_seq) AS end_seq
FROM r
