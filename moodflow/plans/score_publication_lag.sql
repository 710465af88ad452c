-- Per window, the broker times of its first and final valid score records and their lag after the window end.
WITH @score_records@
SELECT id, window_end, min(published_at) AS first_at, max(published_at) AS final_at,
       (epoch_us(min(published_at)) - epoch_us(window_end)) / 1e6 AS first_lag_s,
       (epoch_us(max(published_at)) - epoch_us(window_end)) / 1e6 AS final_lag_s
FROM score_points
GROUP BY id, window_end
