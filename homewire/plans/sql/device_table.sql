SELECT id, name, status FROM device_records
WHERE id IS NOT NULL AND name IS NOT NULL AND status IN ('ON', 'OFF')
