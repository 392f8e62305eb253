-- Distinct master rows whose id has no sentiment row; NULL ids always listed.
SELECT tweet_id, timezone('UTC', tweet_time) AS tweet_time, tweet_text, tweet_language, tweet_likes,
       tweet_replies, tweet_retweets, scrap_search_query, scrap_search_character, _data_ingest_date,
       _data_master_date
FROM (SELECT DISTINCT * FROM master_posts m
      WHERE NOT EXISTS (SELECT 1 FROM post_sentiment s WHERE s.tweet_id = m.tweet_id))
