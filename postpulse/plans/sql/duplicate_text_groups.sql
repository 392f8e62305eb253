-- Texts posted under at least three ids.
SELECT tweet_text, count(DISTINCT tweet_id) AS posts,
       list_sort(list_distinct(list(scrap_search_character))) AS topics,
       timezone('UTC', min(tweet_time)) AS first_time, timezone('UTC', max(tweet_time)) AS last_time
FROM master_posts WHERE tweet_id IS NOT NULL AND length(tweet_text) > 0
GROUP BY tweet_text HAVING count(DISTINCT tweet_id) >= 3
