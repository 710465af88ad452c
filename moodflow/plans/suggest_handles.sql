-- Handles mentioned by watchlist accounts that neither list names, by ASCII case-folded text.
WITH @feed_lines@,
mentions AS (
  SELECT DISTINCT line, author_id, translate(m ->> '$.screen_name', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle
  FROM (
    SELECT line, author_id, unnest(raw -> '$.entities.user_mentions[*]') AS m
    FROM (SELECT row_number() OVER () AS line, author_id, raw FROM feed WHERE is_post)
    WHERE author_id IN (SELECT id FROM watchlist)
  )
  WHERE json_type(m, '$.screen_name') = 'VARCHAR'
),
known AS (
  SELECT handle AS name FROM handles WHERE handle IS NOT NULL
  UNION ALL SELECT name FROM watchlist
  UNION ALL SELECT screen_name FROM accounts WHERE account_id IN (SELECT id FROM watchlist)
)
SELECT handle, count(*) AS posts, count(DISTINCT author_id) AS authors,
       handle IN (SELECT translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM accounts) AS in_directory
FROM mentions
WHERE handle <> ''
  AND handle NOT IN (SELECT translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM known)
GROUP BY handle
