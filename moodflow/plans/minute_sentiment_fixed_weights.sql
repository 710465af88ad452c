-- Per-minute mean stand-in sentiment of English posts by the first 50 watchlist accounts.
WITH @feed_lines@,
head AS (SELECT id FROM watchlist ORDER BY position LIMIT 50),
counted AS (
  SELECT created_ts, @filtered_words(replace(text, ',', ''))@ AS words
  FROM feed
  WHERE is_post AND lang = 'en' AND author_id IN (SELECT id FROM head) AND length(text) > 0
)
SELECT date_trunc('minute', created_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_posts,
       avg(@stand_in(words)@) AS sentiment
FROM counted
GROUP BY 1
