-- Posts with "rally" or "crash" as a whole word, ignoring case.
WITH @feed_lines@
SELECT post_id, created_ts, text
FROM feed
WHERE is_post
  AND list_has_any(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]'), ['rally', 'crash'])
