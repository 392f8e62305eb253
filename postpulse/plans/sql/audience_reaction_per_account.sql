-- Replies received per account and the plain means of their non-zero scores.
WITH replies AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS tweet_id, r.id AS account_id
    FROM (SELECT id, user_id, unnest(reply_to) AS r FROM post_archive)
    WHERE id IS NOT NULL AND r.id IS NOT NULL AND r.id IS DISTINCT FROM CAST(user_id AS VARCHAR)
)
SELECT account_id, count(DISTINCT replies.tweet_id) AS replies, count(DISTINCT s.tweet_id) AS scored_replies,
       avg(s.sentiment_score) AS avg_score, avg(s.sentiment_magnitude) AS avg_magnitude
FROM replies LEFT JOIN post_sentiment s ON s.tweet_id = replies.tweet_id AND s.sentiment_score <> 0
GROUP BY account_id
