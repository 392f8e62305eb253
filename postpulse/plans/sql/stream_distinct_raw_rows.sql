-- Each distinct raw row once, with its number of copies.
SELECT id, conversation_id, created_at, date, timezone, place, tweet, language, hashtags, cashtags, user_id, user_id_str, username, name, day, hour, link, urls, photos, video, thumbnail, retweet, nlikes, nreplies, nretweets, quote_url, search, near, geo, source, user_rt_id, user_rt, retweet_id, reply_to, retweet_date, translate, trans_src, trans_dest, character, _data_ingest_date, count(*) AS copies FROM raw_posts GROUP BY ALL
