WITH m AS (SELECT DISTINCT seq, topic, octet_length(payload) AS n FROM mqtt_messages)
SELECT topic, count(*) AS n_messages, sum(n) AS n_bytes, min(seq) AS first_seq, max(seq) AS last_seq,
  CAST(len(string_split(topic, '/')) AS INTEGER) AS n_levels
FROM m GROUP BY topic
