-- The archive: every post line with its UTC stamp text and UTC date.
WITH @feed_lines@
SELECT raw, strftime(created_ts, '%Y-%m-%dT%H:%M:%S.%f+0000') AS "timestamp", CAST(created_ts AS DATE) AS date
FROM feed WHERE is_post
