-- Share of each master date's posts that are scored, per language.
WITH p AS (SELECT DISTINCT tweet_id, _data_master_date, tweet_language FROM master_posts WHERE tweet_id IS NOT NULL),
f AS (SELECT tweet_id, min(_data_sentiment_date) AS first_scored FROM post_sentiment GROUP BY tweet_id)
SELECT _data_master_date, tweet_language, count(DISTINCT p.tweet_id) AS posts,
       count(DISTINCT CASE WHEN f.tweet_id IS NOT NULL THEN p.tweet_id END) AS scored,
       count(DISTINCT CASE WHEN f.tweet_id IS NOT NULL THEN p.tweet_id END) / count(DISTINCT p.tweet_id) AS coverage,
       min(f.first_scored) AS first_scored
FROM p LEFT JOIN f ON p.tweet_id = f.tweet_id GROUP BY ALL
