-- Stand-in probability of each message's cleaned text.
WITH @messages@,
worded AS (SELECT "partition", "offset", @filtered_words(@cleaned(tweet)@)@ AS words FROM messages)
SELECT "partition", "offset", @stand_in(words)@ AS probability
FROM worded
