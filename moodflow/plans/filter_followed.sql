-- Posts written by any watchlist account.
WITH @feed_lines@
SELECT post_id, author_id, created_ts
FROM feed
WHERE is_post AND author_id IN (SELECT id FROM watchlist)
