WITH r AS (
  SELECT DISTINCT seq, ts, device, is_on FROM command_requests
  WHERE device IS NOT NULL AND is_on IS NOT NULL
), p AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts, lag(is_on) OVER w AS prev_on
  FROM r WINDOW w AS (PARTITION BY device ORDER BY seq)
)
SELECT seq, device, prev_seq, epoch(ts) - epoch(prev_ts) AS seconds FROM p
WHERE prev_seq IS NOT NULL AND prev_on <> is_on AND epoch(ts) - epoch(prev_ts) <= 10
