-- Plain means over non-zero scores joined to every master row of their id.
SELECT m.tweet_language, avg(s.sentiment_score) AS lang_avg_score,
       avg(s.sentiment_magnitude) AS lang_avg_magnitude, count(*) AS pairs
FROM post_sentiment s LEFT JOIN master_posts m ON s.tweet_id = m.tweet_id
WHERE s.sentiment_score <> 0
GROUP BY m.tweet_language
