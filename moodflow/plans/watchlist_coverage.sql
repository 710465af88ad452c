-- Feed traffic per watchlist entry: posts, English posts, last post, directory presence.
WITH @feed_lines@,
per_author AS (
  SELECT author_id, count(*) AS posts, count(*) FILTER (WHERE lang = 'en') AS en_posts,
         max(created_ts) AS last_post
  FROM feed WHERE is_post AND author_id IS NOT NULL
  GROUP BY author_id
)
SELECT w.position, w.id,
       coalesce(p.posts, 0) AS posts,
       coalesce(p.en_posts, 0) AS en_posts,
       p.last_post,
       EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = w.id) AS in_directory
FROM watchlist w
LEFT JOIN per_author p ON p.author_id = w.id
