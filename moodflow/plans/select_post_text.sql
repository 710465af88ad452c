-- Publishable text of each post: selectable and non-empty, commas deleted.
WITH @feed_lines@
SELECT post_id, replace(text, ',', '') AS tweet
FROM feed WHERE is_post AND text IS NOT NULL AND length(text) > 0
