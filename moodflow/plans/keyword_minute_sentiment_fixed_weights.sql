-- Per-minute mean stand-in sentiment of English posts mentioning "rally" or "crash".
WITH @feed_lines@,
counted AS (
  SELECT created_ts, @filtered_words(replace(text, ',', ''))@ AS words
  FROM feed
  WHERE is_post AND lang = 'en' AND length(text) > 0
    AND list_has_any(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]'), ['rally', 'crash'])
)
SELECT date_trunc('minute', created_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_posts,
       avg(@stand_in(words)@) AS sentiment
FROM counted
GROUP BY 1
