-- Posts and distinct authors per tracked keyword ("crash", "rally") and UTC day, English posts only.
WITH @feed_lines@,
terms AS (SELECT * FROM (VALUES ('crash'), ('rally')) AS t(keyword))
SELECT terms.keyword, CAST(feed.created_ts AS DATE) AS date,
       count(*) AS posts, count(DISTINCT feed.author_id) AS authors
FROM feed, terms
WHERE feed.is_post AND feed.lang = 'en'
  AND list_contains(regexp_split_to_array(lower(feed.text), '[^A-Za-z0-9_]'), terms.keyword)
GROUP BY 1, 2
