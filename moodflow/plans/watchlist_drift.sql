-- Ids resolved from the handle list or listed on the watchlist, but not both.
WITH resolved AS (
  SELECT DISTINCT a.account_id AS id
  FROM handles h
  JOIN accounts a
    ON translate(h.handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(a.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  WHERE h.handle <> '' AND a.screen_name <> ''
),
listed AS (SELECT DISTINCT id FROM watchlist)
SELECT id, 'handles_only' AS side FROM resolved WHERE id NOT IN (SELECT id FROM listed)
UNION ALL
SELECT id, 'watchlist_only' AS side FROM listed WHERE id NOT IN (SELECT id FROM resolved)
