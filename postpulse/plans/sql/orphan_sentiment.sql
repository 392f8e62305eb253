-- Scores without master row, and whether raw holds the post.
SELECT s.*, EXISTS (SELECT 1 FROM raw_posts r WHERE r.id = s.tweet_id) AS in_raw
FROM post_sentiment s
WHERE NOT EXISTS (SELECT 1 FROM master_posts m WHERE m.tweet_id = s.tweet_id)
