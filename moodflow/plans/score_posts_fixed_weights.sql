-- Stand-in probability of each message.
WITH @messages@,
worded AS (SELECT "partition", "offset", created_ts, @filtered_words(tweet)@ AS words FROM messages)
SELECT "partition", "offset", created_ts, @stand_in(words)@ AS probability
FROM worded
