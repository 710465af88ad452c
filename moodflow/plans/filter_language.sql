-- Posts declared English.
WITH @feed_lines@
SELECT post_id, author_id, lang, created_ts
FROM feed WHERE is_post AND lang IN ('en')
