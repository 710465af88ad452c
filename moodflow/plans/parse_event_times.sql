-- created_at strings of object lines and their UTC instants.
WITH @feed_lines@
SELECT created_at, created_ts
FROM feed WHERE is_object AND created_at IS NOT NULL
