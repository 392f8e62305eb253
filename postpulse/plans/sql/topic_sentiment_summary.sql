-- One summary row per topic over matched pairs.
WITH pairs AS (
    SELECT s.*, timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.scrap_search_character
    FROM post_sentiment s INNER JOIN master_posts m ON s.tweet_id = m.tweet_id
)
SELECT scrap_search_character, count(DISTINCT tweet_id) AS scored_posts, count(*) AS pairs,
       avg(CASE WHEN sentiment_score <> 0 THEN sentiment_score END) AS avg_score, avg(CASE WHEN sentiment_score <> 0 THEN sentiment_magnitude END) AS avg_magnitude,
       (count(*) FILTER (WHERE sentiment_score > 0)) / count(*) AS share_positive,
       (count(*) FILTER (WHERE sentiment_score < 0)) / count(*) AS share_negative,
       (count(*) FILTER (WHERE sentiment_score = 0)) / count(*) AS share_zero
FROM pairs WHERE sentiment_score IS NOT NULL GROUP BY ALL
