-- Per minute of English posts by the first 50 watchlist accounts: posts, the account with most
-- of them (smallest id on ties), its posts and its share of the minute.
WITH @feed_lines@,
head AS (SELECT id FROM watchlist ORDER BY position LIMIT 50),
per_author AS (
  SELECT date_trunc('minute', created_ts) AS window_start, author_id, count(*) AS n
  FROM feed
  WHERE is_post AND lang = 'en' AND author_id IN (SELECT id FROM head)
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY window_start) AS n_posts,
         row_number() OVER (PARTITION BY window_start ORDER BY n DESC, author_id) AS rank
  FROM per_author
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       CAST(n_posts AS BIGINT) AS n_posts, author_id AS top_author_id, n AS top_author_posts,
       n / n_posts AS top_author_share
FROM ranked
WHERE rank = 1
