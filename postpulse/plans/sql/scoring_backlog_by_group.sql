-- Unscored backlog per language and topic.
WITH u AS (
    SELECT DISTINCT * FROM master_posts m
    WHERE NOT EXISTS (SELECT 1 FROM post_sentiment s WHERE s.tweet_id = m.tweet_id)
), r AS (
    SELECT *, length(tweet_text) AS len,
           row_number() OVER (PARTITION BY tweet_language, scrap_search_character
                              ORDER BY length(tweet_text) DESC NULLS LAST, tweet_id ASC NULLS LAST,
                                       tweet_text ASC NULLS LAST) AS rk
    FROM u
)
SELECT tweet_language, scrap_search_character, count(*) AS unscored_rows, count(DISTINCT tweet_id) AS unscored_ids,
       count(*) FILTER (WHERE len >= 400) AS long_rows, count(*) FILTER (WHERE len >= 400) >= 100 AS blocked,
       count(*) FILTER (WHERE rk <= 100 AND tweet_language IN ('en', 'es', 'fr', 'pt', 'ja') AND len < 400) AS queue_rows
FROM r GROUP BY ALL
