-- Feed lines that cannot be processed, with the first reason that applies.
WITH @feed_lines@
SELECT received_at, raw AS payload, reason
FROM feed WHERE reason IS NOT NULL
