-- Non-zero averages per language and topic over matched pairs.
WITH pairs AS (
    SELECT s.*, timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.scrap_search_character
    FROM post_sentiment s INNER JOIN master_posts m ON s.tweet_id = m.tweet_id
)
SELECT tweet_language, scrap_search_character, count(*) AS pairs, count(DISTINCT tweet_id) AS posts,
       avg(CASE WHEN sentiment_score <> 0 THEN sentiment_score END) AS avg_score, avg(CASE WHEN sentiment_score <> 0 THEN sentiment_magnitude END) AS avg_magnitude
FROM pairs GROUP BY ALL
