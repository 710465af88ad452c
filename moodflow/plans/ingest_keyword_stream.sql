-- Messages for English posts that name "rally" or "crash", whoever wrote them.
WITH @feed_lines@
SELECT created_at, replace(text, ',', '') AS tweet
FROM feed
WHERE is_post AND lang = 'en' AND text <> ''
  AND list_has_any(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]'), ['rally', 'crash'])
