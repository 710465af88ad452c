-- Valid score records as series points.
WITH @score_records@
SELECT "partition", "offset", id, window_end, "timestamp", sentiment_score FROM score_points
