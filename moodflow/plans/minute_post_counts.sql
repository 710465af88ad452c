-- Messages and empty messages per minute of post time.
WITH @messages@
SELECT date_trunc('minute', created_ts) AS window_start,
       date_trunc('minute', created_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS messages,
       count(*) FILTER (WHERE length(tweet) = 0) AS empty
FROM messages
GROUP BY 1, 2
