-- Post-topic records that are not messages, with the first reason that applies.
WITH @messages@
SELECT "partition", "offset", payload, reason
FROM topic_checked WHERE reason IS NOT NULL
