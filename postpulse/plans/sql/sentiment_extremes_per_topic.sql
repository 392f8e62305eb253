-- Five most positive and negative candidates per topic.
WITH pairs AS (
    SELECT s.*, timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.scrap_search_character
    FROM post_sentiment s INNER JOIN master_posts m ON s.tweet_id = m.tweet_id
), c AS (
    SELECT DISTINCT scrap_search_character, tweet_id, tweet_text, sentiment_score FROM pairs
    WHERE scrap_search_character IS NOT NULL AND tweet_id IS NOT NULL AND sentiment_score IS NOT NULL
), r AS (
    SELECT *, 'positive' AS side, row_number() OVER (PARTITION BY scrap_search_character
        ORDER BY sentiment_score DESC, tweet_id ASC, tweet_text ASC NULLS LAST) AS rank FROM c
    UNION ALL
    SELECT *, 'negative' AS side, row_number() OVER (PARTITION BY scrap_search_character
        ORDER BY sentiment_score ASC, tweet_id ASC, tweet_text ASC NULLS LAST) AS rank FROM c
)
SELECT scrap_search_character, side, CAST(rank AS INTEGER) AS rank, tweet_id, tweet_text, sentiment_score
FROM r WHERE rank <= 5
