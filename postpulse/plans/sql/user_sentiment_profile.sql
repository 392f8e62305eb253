-- Authors with at least three scored posts.
WITH a AS (SELECT DISTINCT id, user_id FROM raw_posts WHERE id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT user_id, min(username) AS username FROM raw_posts WHERE user_id IS NOT NULL GROUP BY 1),
s AS (SELECT s.*, a.user_id FROM post_sentiment s JOIN a ON s.tweet_id = a.id)
SELECT s.user_id, any_value(n.username) AS username, count(DISTINCT tweet_id) AS scored_posts, count(*) AS scores,
       avg(CASE WHEN sentiment_score <> 0 THEN sentiment_score END) AS avg_score, avg(CASE WHEN sentiment_score <> 0 THEN sentiment_magnitude END) AS avg_magnitude
FROM s LEFT JOIN n ON s.user_id = n.user_id
GROUP BY s.user_id HAVING count(DISTINCT tweet_id) >= 3
