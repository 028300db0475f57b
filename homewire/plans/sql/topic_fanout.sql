-- every (message, subscriber) pair whose filter matches, by comparing topic levels directly
WITH m AS (SELECT DISTINCT seq, topic FROM mqtt_messages),
f AS (
  SELECT DISTINCT subscriber, pattern, string_split(pattern, '/') AS lv FROM topic_subscriptions
),
v AS (
  SELECT subscriber, lv,
    lv[len(lv)] = '#' AS has_hash,
    CASE WHEN lv[len(lv)] = '#' THEN lv[1:len(lv) - 1] ELSE lv END AS body
  FROM f
  WHERE len(list_filter(lv, lambda x: (contains(x, '+') AND x <> '+') OR (contains(x, '#') AND x <> '#'))) = 0
    AND (list_position(lv, '#') IS NULL OR list_position(lv, '#') = len(lv))
),
t AS (SELECT seq, topic, string_split(topic, '/') AS tl FROM m)
SELECT DISTINCT t.seq, v.subscriber
FROM t, v
WHERE (CASE WHEN v.has_hash THEN len(t.tl) >= len(v.body) ELSE len(t.tl) = len(v.body) END)
  AND NOT (starts_with(t.topic, '$') AND v.lv[1] IN ('+', '#'))
  AND (len(v.body) = 0 OR list_bool_and(list_transform(range(1, len(v.body) + 1),
        lambda i: v.body[i] = '+' OR v.body[i] = t.tl[i])))
