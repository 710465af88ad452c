-- Post-topic records whose value is a JSON object with a string tweet and a parsable created_at.
WITH @messages@
SELECT "partition", "offset", broker_ts AS "timestamp", created_ts, tweet
FROM messages
