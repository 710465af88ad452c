-- How each window's score changed across its valid records, in record order.
WITH @score_records@,
ordered AS (
  SELECT *, lag(sentiment_score) OVER (PARTITION BY id ORDER BY published_at, "partition", "offset") AS prev
  FROM score_points
)
SELECT id, count(*) AS records,
       1 + count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sentiment_score) AS versions,
       arg_min(sentiment_score, (published_at, "partition", "offset")) AS first_score,
       min(published_at) AS first_at,
       arg_max(sentiment_score, (published_at, "partition", "offset")) AS final_score,
       max(published_at) AS final_at
FROM ordered GROUP BY id
