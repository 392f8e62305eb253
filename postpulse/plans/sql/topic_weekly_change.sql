-- Week-over-week change of non-zero averages per topic.
WITH pairs AS (
    SELECT s.*, timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.scrap_search_character
    FROM post_sentiment s INNER JOIN master_posts m ON s.tweet_id = m.tweet_id
), w AS (
    SELECT scrap_search_character, CAST(date_trunc('week', tweet_time) AS DATE) AS week_start,
           count(*) AS pairs, avg(sentiment_score) AS avg_score
    FROM pairs WHERE tweet_time IS NOT NULL AND scrap_search_character IS NOT NULL AND sentiment_score <> 0
    GROUP BY ALL
)
SELECT a.scrap_search_character, a.week_start, a.pairs, a.avg_score, b.avg_score AS prev_avg_score,
       a.avg_score - b.avg_score AS change
FROM w a LEFT JOIN w b ON a.scrap_search_character = b.scrap_search_character
 AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)
