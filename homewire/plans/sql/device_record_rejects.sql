SELECT id, name, status,
  CASE WHEN id IS NULL THEN 'null_id' WHEN name IS NULL THEN 'null_name'
       WHEN status IS NULL THEN 'null_status' ELSE 'bad_status' END AS reason
FROM device_records
WHERE id IS NULL OR name IS NULL OR status IS NULL OR status NOT IN ('ON', 'OFF')
