-- Whole minutes between the first and last window end with no series point.
WITH @score_records@,
ends AS (SELECT DISTINCT window_end FROM score_points),
grid AS (
  SELECT unnest(generate_series(
           date_trunc('minute', (SELECT min(window_end) FROM ends) + INTERVAL 59 SECOND),
           (SELECT max(window_end) FROM ends), INTERVAL 1 MINUTE)) AS missing_end
)
SELECT missing_end FROM grid WHERE missing_end NOT IN (SELECT window_end FROM ends)
