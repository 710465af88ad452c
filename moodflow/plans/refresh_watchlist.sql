-- Listed accounts under their current names, then newly listed ones, numbered from 0.
WITH listed AS (
  SELECT id, min(position) AS place, arg_min(name, position) AS listed_name FROM watchlist GROUP BY id
),
folded AS (
  SELECT account_id, screen_name,
         translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_name
  FROM accounts
),
named AS (
  SELECT account_id, min(line_no) AS place
  FROM handles JOIN folded
    ON translate(handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = folded_name AND handle <> ''
  GROUP BY account_id
),
both_parts AS (
  SELECT 0 AS part, place, id, screen_name AS name,
         CASE WHEN translate(listed_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') <> folded_name
              THEN 'renamed' ELSE 'kept' END AS status
  FROM listed JOIN folded ON id = account_id
  UNION ALL
  SELECT 1, place, account_id, screen_name, 'added'
  FROM named JOIN folded USING (account_id) WHERE account_id NOT IN (SELECT id FROM listed)
)
SELECT row_number() OVER (ORDER BY part, place, id) - 1 AS position, name, id, status FROM both_parts
