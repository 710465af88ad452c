-- Every training row with its status.
SELECT id, label, tweet,
       CASE WHEN tweet IS NULL THEN 'null_tweet'
            WHEN label IS NULL THEN 'null_label'
            WHEN label NOT IN (0, 1) THEN 'bad_label'
            ELSE 'ok' END AS status
FROM training_posts
