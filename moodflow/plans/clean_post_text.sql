-- Cleaned text of each message.
WITH @messages@
SELECT "partition", "offset", @cleaned(tweet)@ AS cleaned
FROM messages
