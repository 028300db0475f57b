WITH m AS (SELECT DISTINCT seq, topic, ts FROM mqtt_messages WHERE ts IS NOT NULL),
h AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts FROM m
)
SELECT seq, topic, ts, high_ts, epoch(high_ts) - epoch(ts) AS lag_seconds FROM h
WHERE epoch(high_ts) - epoch(ts) > 300
