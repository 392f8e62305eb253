-- Pairs per topic and tenth-wide score bin.
WITH pairs AS (
    SELECT s.*, timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.scrap_search_character
    FROM post_sentiment s LEFT JOIN master_posts m ON s.tweet_id = m.tweet_id
)
SELECT scrap_search_character, CAST(least(floor(sentiment_score * 10), 9) AS INTEGER) AS bin, count(*) AS pairs
FROM pairs WHERE sentiment_score IS NOT NULL GROUP BY ALL
