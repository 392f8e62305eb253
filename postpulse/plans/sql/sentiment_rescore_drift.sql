-- Posts scored more than once.
SELECT tweet_id, count(*) AS scores, min(_data_sentiment_date) AS first_date, max(_data_sentiment_date) AS last_date,
       min(sentiment_score) AS min_score, max(sentiment_score) AS max_score,
       max(sentiment_score) - min(sentiment_score) AS score_range,
       coalesce(bool_or(sentiment_score > 0), false) AND coalesce(bool_or(sentiment_score < 0), false) AS sign_changed
FROM post_sentiment WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) >= 2
