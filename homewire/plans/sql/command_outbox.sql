SELECT seq, 'zigbee2mqtt/' || device || '/set' AS topic,
  encode(CASE WHEN is_on THEN '{"state":"ON"}' ELSE '{"state":"OFF"}' END) AS payload,
  CAST(1 AS INTEGER) AS qos, false AS retain
FROM (SELECT DISTINCT seq, device, is_on FROM command_requests) r
WHERE device IS NOT NULL AND is_on IS NOT NULL
