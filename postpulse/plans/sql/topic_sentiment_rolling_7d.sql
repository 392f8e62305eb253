-- Trailing seven-day non-zero averages for every day of each topic's span.
WITH pairs AS (
    SELECT s.*, timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.scrap_search_character
    FROM post_sentiment s INNER JOIN master_posts m ON s.tweet_id = m.tweet_id
), p AS (
    SELECT scrap_search_character, CAST(tweet_time AS DATE) AS day, sentiment_score, sentiment_magnitude
    FROM pairs WHERE tweet_time IS NOT NULL AND scrap_search_character IS NOT NULL AND sentiment_score <> 0
), span AS (SELECT scrap_search_character, min(day) AS lo, max(day) AS hi FROM p GROUP BY 1),
grid AS (
    SELECT scrap_search_character, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT g.scrap_search_character, g.day, count(p.day) AS pairs_7d,
       avg(p.sentiment_score) AS avg_score_7d, avg(p.sentiment_magnitude) AS avg_magnitude_7d
FROM grid g LEFT JOIN p ON p.scrap_search_character = g.scrap_search_character
 AND p.day BETWEEN g.day - INTERVAL 6 DAY AND g.day
GROUP BY g.scrap_search_character, g.day
