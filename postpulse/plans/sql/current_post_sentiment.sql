-- The mean of each post's latest run.
WITH last AS (SELECT tweet_id, max(_data_sentiment_date) AS scored_on, count(*) AS times_scored
              FROM post_sentiment WHERE tweet_id IS NOT NULL GROUP BY tweet_id)
SELECT l.tweet_id, avg(s.sentiment_score) AS sentiment_score, avg(s.sentiment_magnitude) AS sentiment_magnitude,
       l.scored_on, any_value(l.times_scored) AS times_scored
FROM last l JOIN post_sentiment s ON s.tweet_id = l.tweet_id AND s._data_sentiment_date = l.scored_on
GROUP BY l.tweet_id, l.scored_on
