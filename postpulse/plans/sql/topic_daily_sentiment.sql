-- Daily sentiment per topic by creation day.
WITH pairs AS (
    SELECT s.*, timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.scrap_search_character
    FROM post_sentiment s INNER JOIN master_posts m ON s.tweet_id = m.tweet_id
)
SELECT scrap_search_character, CAST(tweet_time AS DATE) AS day, count(*) AS pairs,
       avg(CASE WHEN sentiment_score <> 0 THEN sentiment_score END) AS avg_score, avg(CASE WHEN sentiment_score <> 0 THEN sentiment_magnitude END) AS avg_magnitude,
       count(*) FILTER (WHERE sentiment_score > 0) AS positive, count(*) FILTER (WHERE sentiment_score < 0) AS negative
FROM pairs WHERE tweet_time IS NOT NULL AND scrap_search_character IS NOT NULL GROUP BY ALL
