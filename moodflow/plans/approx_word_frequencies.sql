-- Words making up at least 0.5% of all filtered words, with exact counts.
WITH @messages@,
words AS (SELECT unnest(@filtered_words(tweet)@) AS word FROM messages),
counts AS (SELECT word, count(*) AS est_count FROM words GROUP BY word)
SELECT word, est_count FROM counts
WHERE est_count >= 0.005 * (SELECT sum(est_count) FROM counts)
