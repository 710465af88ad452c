-- The 10 most frequent filtered words of each hour of post time.
WITH @messages@,
words AS (
  SELECT date_trunc('hour', created_ts) AS hour_start, unnest(@filtered_words(tweet)@) AS word
  FROM messages
),
counts AS (
  SELECT hour_start, word, count(*) AS occurrences FROM words GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY occurrences DESC, word) AS rank
  FROM counts
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, word, occurrences FROM ranked WHERE rank <= 10
