-- Posts and distinct authors per UTC day and language.
WITH @feed_lines@
SELECT CAST(created_ts AS DATE) AS date, lang, count(*) AS posts, count(DISTINCT author_id) AS authors
FROM feed WHERE is_post
GROUP BY 1, 2
