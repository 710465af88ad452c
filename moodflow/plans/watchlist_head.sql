-- The first 50 watchlist entries in list order.
SELECT position, name, id
FROM watchlist
ORDER BY position
LIMIT 50
