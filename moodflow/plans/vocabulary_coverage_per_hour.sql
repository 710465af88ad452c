-- Per hour: messages, filtered words, words in the training vocabulary, messages with none known.
WITH @messages@,
training_words AS (
  SELECT unnest(@filtered_words(tweet)@) AS word
  FROM training_posts WHERE tweet IS NOT NULL AND label IN (0, 1)
),
vocabulary AS (SELECT word FROM training_words GROUP BY word HAVING count(*) >= 5),
per_message AS (
  SELECT "partition", "offset", date_trunc('hour', created_ts) AS hour_start,
         @filtered_words(tweet)@ AS words
  FROM messages
),
occurrences AS (SELECT "partition", "offset", unnest(words) AS word FROM per_message),
known AS (
  SELECT o."partition", o."offset", count(*) AS n_known
  FROM occurrences o JOIN vocabulary v ON v.word = o.word
  GROUP BY 1, 2
),
counted AS (
  SELECT p.hour_start, len(p.words) AS n_words, coalesce(k.n_known, 0) AS n_known
  FROM per_message p LEFT JOIN known k ON k."partition" = p."partition" AND k."offset" = p."offset"
)
SELECT hour_start, count(*) AS messages, sum(n_words) AS words, sum(n_known) AS known,
       count(*) FILTER (WHERE n_known = 0) AS no_known
FROM counted
GROUP BY 1
