-- Each score with its post (left join on tweet_id) and the non-zero averages
-- of its post's language and topic, joined back by equality.
WITH pairs AS (
    SELECT s.tweet_id, s.sentiment_score, s.sentiment_magnitude, s._data_sentiment_date,
           timezone('UTC', m.tweet_time) AS tweet_time, m.tweet_text, m.tweet_language, m.tweet_likes, m.tweet_replies,
           m.tweet_retweets, m.scrap_search_query, m.scrap_search_character,
           m._data_ingest_date, m._data_master_date
    FROM post_sentiment s LEFT JOIN master_posts m ON s.tweet_id = m.tweet_id
), lang AS (
    SELECT tweet_language, avg(sentiment_score) AS lang_avg_score,
           avg(sentiment_magnitude) AS lang_avg_magnitude
    FROM pairs WHERE sentiment_score <> 0 GROUP BY tweet_language
), topic AS (
    SELECT scrap_search_character, avg(sentiment_score) AS char_avg_score,
           avg(sentiment_magnitude) AS char_avg_magnitude
    FROM pairs WHERE sentiment_score <> 0 GROUP BY scrap_search_character
)
SELECT p.*, lang.lang_avg_score, lang.lang_avg_magnitude,
       topic.char_avg_score, topic.char_avg_magnitude
FROM pairs p
LEFT JOIN lang ON p.tweet_language = lang.tweet_language
LEFT JOIN topic ON p.scrap_search_character = topic.scrap_search_character
