-- Ids held by several master rows.
WITH d AS (SELECT tweet_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM master_posts)
           WHERE tweet_id IS NOT NULL GROUP BY tweet_id)
SELECT m.tweet_id, count(*) AS master_rows, list_sort(list_distinct(list(scrap_search_character))) AS topics,
       count(DISTINCT (tweet_likes, tweet_replies, tweet_retweets)) AS counter_variants,
       count(DISTINCT _data_master_date) AS batches, count(*) - any_value(d.distinct_rows) AS identical_rows
FROM master_posts m JOIN d ON m.tweet_id = d.tweet_id
GROUP BY m.tweet_id HAVING count(*) >= 2
