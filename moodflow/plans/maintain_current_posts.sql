WITH @feed_lines@,
deleted AS (
  SELECT DISTINCT TRY_CAST(js ->> '$.delete.status.id' AS BIGINT) AS post_id
  FROM (SELECT CASE WHEN is_object THEN raw END AS js FROM feed)
)
SELECT post_id, author_id, lang, created_ts, received_at, raw
FROM feed
WHERE is_post AND post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM deleted WHERE post_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, raw DESC) = 1
