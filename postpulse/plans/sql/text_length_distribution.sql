-- Distinct posts per language and fifty-character bucket.
WITH d AS (SELECT DISTINCT tweet_id, tweet_text, tweet_language FROM master_posts WHERE tweet_text IS NOT NULL)
SELECT tweet_language, CAST(least(floor(length(tweet_text) / 50) * 50, 1000) AS INTEGER) AS bucket,
       count(*) AS posts, least(floor(length(tweet_text) / 50) * 50, 1000) >= 400 AS at_or_over_limit
FROM d GROUP BY ALL
