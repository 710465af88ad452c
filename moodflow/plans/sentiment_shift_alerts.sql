-- Each point of the series against the mean and deviation of the 30 points before it.
WITH @score_records@,
series AS (
  SELECT id, window_end, arg_max(sentiment_score, (published_at, "partition", "offset")) AS sentiment_score
  FROM score_points GROUP BY id, window_end
),
compared AS (
  SELECT *, count(*) OVER earlier >= 10 AS enough,
         avg(sentiment_score) OVER earlier AS mean, stddev_samp(sentiment_score) OVER earlier AS sd
  FROM series
  WINDOW earlier AS (ORDER BY window_end, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT id, window_end, sentiment_score,
       CASE WHEN enough THEN mean END AS baseline_mean,
       CASE WHEN enough THEN sd END AS baseline_sd,
       enough AND abs(sentiment_score - mean) > greatest(3 * sd, 1e-9) AS alert
FROM compared
