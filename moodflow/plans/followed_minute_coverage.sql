-- Per minute of post time: English posts, those by the first 50 watchlist accounts, and their share.
WITH @feed_lines@,
head AS (SELECT id FROM watchlist ORDER BY position LIMIT 50),
english AS (
  SELECT date_trunc('minute', created_ts) AS window_start,
         coalesce(author_id IN (SELECT id FROM head), false) AS followed
  FROM feed
  WHERE is_post AND lang = 'en'
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS english_posts,
       count(*) FILTER (WHERE followed) AS followed_posts,
       count(*) FILTER (WHERE followed) / count(*) AS followed_share
FROM english
GROUP BY 1
