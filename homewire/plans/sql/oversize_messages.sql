WITH m AS (SELECT DISTINCT seq, topic, octet_length(payload) AS pb FROM mqtt_messages)
SELECT seq, topic, CAST(pb AS INTEGER) AS payload_bytes, CAST(strlen(topic) AS INTEGER) AS topic_bytes
FROM m WHERE pb + strlen(topic) > 1048576
