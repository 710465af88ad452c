-- Typed posts: one row per feed line that is a JSON object with a parsable created_at.
WITH @feed_lines@
SELECT post_id, author_id, lang, created_ts, received_at, text
FROM feed WHERE is_post
