-- Per topic and creation day: posts and the sum of each post's largest counters.
WITH p AS (
    SELECT scrap_search_character, tweet_id, CAST(timezone('UTC', min(tweet_time)) AS DATE) AS day,
           max(tweet_likes) AS l, max(tweet_replies) AS r, max(tweet_retweets) AS t
    FROM master_posts WHERE tweet_id IS NOT NULL AND scrap_search_character IS NOT NULL GROUP BY 1, 2
)
SELECT scrap_search_character, day, count(*) AS posts, coalesce(sum(l), 0) AS likes,
       coalesce(sum(r), 0) AS replies, coalesce(sum(t), 0) AS retweets
FROM p GROUP BY 1, 2
