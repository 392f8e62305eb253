-- Unscored distinct master rows ranked by length per language and topic.
WITH unscored AS (
    SELECT DISTINCT * FROM master_posts m
    WHERE NOT EXISTS (SELECT 1 FROM post_sentiment s WHERE s.tweet_id = m.tweet_id)
), ranked AS (
    SELECT tweet_id, tweet_text, tweet_language, scrap_search_character,
           CAST(length(tweet_text) AS BIGINT) AS tweet_length,
           row_number() OVER (PARTITION BY tweet_language, scrap_search_character
                              ORDER BY length(tweet_text) DESC NULLS LAST, tweet_id ASC NULLS LAST,
                                       tweet_text ASC NULLS LAST) AS part_rank
    FROM unscored
), queue AS (
    SELECT * FROM ranked
    WHERE part_rank <= 100 AND tweet_language IN ('en', 'es', 'fr', 'pt', 'ja') AND tweet_length < 400
)
SELECT * FROM queue
ORDER BY part_rank DESC, tweet_language ASC NULLS LAST, scrap_search_character ASC NULLS LAST
