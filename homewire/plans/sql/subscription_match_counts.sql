WITH m AS (SELECT DISTINCT seq, topic, octet_length(payload) AS n FROM mqtt_messages),
f AS (SELECT DISTINCT subscriber, pattern, string_split(pattern, '/') AS lv FROM topic_subscriptions),
v AS (
  SELECT subscriber, pattern, lv,
    len(list_filter(lv, lambda x: (contains(x, '+') AND x <> '+') OR (contains(x, '#') AND x <> '#'))) = 0
      AND (list_position(lv, '#') IS NULL OR list_position(lv, '#') = len(lv)) AS valid,
    lv[len(lv)] = '#' AS has_hash,
    CASE WHEN lv[len(lv)] = '#' THEN lv[1:len(lv) - 1] ELSE lv END AS body
  FROM f
),
t AS (SELECT seq, topic, n, string_split(topic, '/') AS tl FROM m),
hits AS (
  SELECT v.subscriber, v.pattern, count(*) AS n_messages, sum(t.n) AS n_bytes
  FROM t, v
  WHERE v.valid
    AND (CASE WHEN v.has_hash THEN len(t.tl) >= len(v.body) ELSE len(t.tl) = len(v.body) END)
    AND NOT (starts_with(t.topic, '$') AND v.lv[1] IN ('+', '#'))
    AND (len(v.body) = 0 OR list_bool_and(list_transform(range(1, len(v.body) + 1),
          lambda i: v.body[i] = '+' OR v.body[i] = t.tl[i])))
  GROUP BY 1, 2
)
SELECT v.subscriber, v.pattern, v.valid,
  coalesce(h.n_messages, 0) AS n_messages, CAST(coalesce(h.n_bytes, 0) AS BIGINT) AS n_bytes
FROM v LEFT JOIN hits h ON h.subscriber = v.subscriber AND h.pattern = v.pattern
