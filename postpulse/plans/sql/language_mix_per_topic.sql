-- Share of each language among a topic's distinct posts.
WITH d AS (SELECT DISTINCT scrap_search_character, tweet_language, tweet_id FROM master_posts WHERE tweet_id IS NOT NULL),
t AS (SELECT scrap_search_character, count(DISTINCT tweet_id) AS n FROM d GROUP BY 1)
SELECT d.scrap_search_character, d.tweet_language, count(*) AS posts, count(*) / any_value(t.n) AS share
FROM d JOIN t ON d.scrap_search_character IS NOT DISTINCT FROM t.scrap_search_character
GROUP BY d.scrap_search_character, d.tweet_language
