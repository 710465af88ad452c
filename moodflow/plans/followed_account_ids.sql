-- The follow list: ids of the first 50 watchlist entries as decimal text.
SELECT position, CAST(id AS VARCHAR) AS id_text
FROM watchlist
ORDER BY position
LIMIT 50
