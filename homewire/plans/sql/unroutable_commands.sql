WITH r AS (
  SELECT DISTINCT seq, device FROM command_requests
  WHERE device IS NOT NULL AND is_on IS NOT NULL
), d AS (
  SELECT id FROM device_records
  WHERE id IS NOT NULL AND name IS NOT NULL AND status IN ('ON', 'OFF')
), c AS (
  SELECT r.seq, r.device,
    CASE WHEN r.device = '' THEN 'empty_name'
         WHEN contains(r.device, '/') THEN 'slash_in_name'
         WHEN trim(r.device, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
              || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
              || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
              || chr(8239) || chr(8287) || chr(12288)) <> r.device THEN 'padded_name'
         WHEN d.id IS NULL THEN 'unregistered' END AS problem
  FROM r LEFT JOIN d ON d.id = r.device
)
SELECT seq, device, problem FROM c WHERE problem IS NOT NULL
