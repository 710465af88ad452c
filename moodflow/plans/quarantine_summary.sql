-- Quarantined records per input, UTC day of arrival and reason.
WITH @feed_lines@, @messages@, @score_records@
SELECT source, date, reason, count(*) AS records FROM (
  SELECT 'feed_posts' AS source, CAST(received_at AS DATE) AS date, reason FROM feed WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'post_topic', CAST(broker_ts AS DATE), reason FROM topic_checked WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'score_topic', CAST(published_at AS DATE), reason FROM score_records WHERE reason IS NOT NULL
)
GROUP BY 1, 2, 3
