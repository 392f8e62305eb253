-- Ten most liked posts per topic.
WITH l AS (
    SELECT scrap_search_character, tweet_id, max(tweet_likes) AS likes FROM master_posts
    WHERE scrap_search_character IS NOT NULL AND tweet_id IS NOT NULL GROUP BY ALL HAVING max(tweet_likes) IS NOT NULL
)
SELECT scrap_search_character, CAST(rank AS INTEGER) AS rank, tweet_id, likes FROM (
    SELECT *, row_number() OVER (PARTITION BY scrap_search_character ORDER BY likes DESC, tweet_id ASC) AS rank FROM l
) WHERE rank <= 10
