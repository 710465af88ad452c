-- Watchlist entries whose account is missing from the directory or was renamed.
SELECT w.position, w.id, w.name,
       a.screen_name AS current_name,
       CASE WHEN a.account_id IS NULL THEN 'missing_account' ELSE 'renamed' END AS reason
FROM watchlist w
LEFT JOIN accounts a ON a.account_id = w.id
WHERE a.account_id IS NULL
   OR translate(w.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   <> translate(a.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
