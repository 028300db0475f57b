WITH m AS (SELECT DISTINCT seq, topic FROM mqtt_messages),
c AS (SELECT topic, count(*) AS est_count FROM m GROUP BY topic)
SELECT topic, est_count FROM c WHERE est_count >= 0.01 * (SELECT count(*) FROM m)
