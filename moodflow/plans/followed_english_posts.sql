-- English posts of the first 50 watchlist accounts, with their comma-free text.
WITH @feed_lines@,
head AS (SELECT id FROM watchlist ORDER BY position LIMIT 50)
SELECT post_id, author_id, created_ts, received_at,
       CASE WHEN length(text) > 0 THEN replace(text, ',', '') END AS tweet
FROM feed
WHERE is_post AND lang = 'en' AND author_id IN (SELECT id FROM head)
