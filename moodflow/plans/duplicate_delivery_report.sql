-- Post ids on more than one post line.
WITH @feed_lines@
SELECT post_id, count(*) AS copies, count(DISTINCT raw) AS payloads,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM feed WHERE is_post
GROUP BY post_id
HAVING count(*) > 1
