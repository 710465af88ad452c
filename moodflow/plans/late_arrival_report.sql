-- Broker lag behind post time, per hour of post time.
WITH @messages@,
lagged AS (
  SELECT date_trunc('hour', created_ts) AS hour_start,
         (epoch_us(broker_ts) - epoch_us(created_ts)) / 1000000.0 AS lag
  FROM messages
)
SELECT hour_start, count(*) AS messages,
       count(*) FILTER (WHERE lag > 60) AS late_1m,
       count(*) FILTER (WHERE lag > 600) AS late_10m,
       count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag < 0) AS early,
       max(lag) AS max_lag_s
FROM lagged
GROUP BY 1
