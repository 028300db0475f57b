WITH r AS (
  SELECT DISTINCT seq, ts, device, is_on FROM command_requests
  WHERE device IS NOT NULL AND is_on IS NOT NULL
)
SELECT device, CAST(timezone('UTC', ts) AS DATE) AS day,
  count(*) FILTER (WHERE is_on) AS n_on, count(*) FILTER (WHERE NOT is_on) AS n_off,
  arg_max(is_on, seq) AS last_is_on
FROM r GROUP BY ALL
