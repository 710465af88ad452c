-- Hourly mean stand-in sentiment over all messages.
WITH @messages@,
scored AS (
  SELECT created_ts, @filtered_words(tweet)@ AS words FROM messages
)
SELECT date_trunc('hour', created_ts) AS hour_start, count(*) AS messages,
       avg(@stand_in(words)@) AS sentiment
FROM scored
GROUP BY 1
