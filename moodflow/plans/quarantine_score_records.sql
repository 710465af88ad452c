-- Invalid score records with the first reason that applies.
WITH @score_records@
SELECT "partition", "offset", key_text AS key, value_text AS value, reason
FROM score_records WHERE reason IS NOT NULL
