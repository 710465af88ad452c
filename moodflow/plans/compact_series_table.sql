-- The compacted series: per window, the latest valid record by broker time, partition, offset.
WITH @score_records@
SELECT id, arg_max("timestamp", (published_at, "partition", "offset")) AS "timestamp",
       arg_max(sentiment_score, (published_at, "partition", "offset")) AS sentiment_score
FROM score_points GROUP BY id
