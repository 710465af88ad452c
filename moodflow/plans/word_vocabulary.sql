-- Filtered training words seen at least five times.
WITH training_words AS (
  SELECT unnest(@filtered_words(tweet)@) AS word
  FROM training_posts WHERE tweet IS NOT NULL AND label IN (0, 1)
)
SELECT word, count(*) AS occurrences FROM training_words GROUP BY word HAVING count(*) >= 5
