SELECT DISTINCT seq, ts, topic, payload FROM mqtt_messages
