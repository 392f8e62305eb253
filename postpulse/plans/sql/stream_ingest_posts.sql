-- Every (archive row, supported latest search) it satisfies, as text rows dated today.
WITH latest AS (
    SELECT name, query FROM search_catalog
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1
), searches AS (
    SELECT name, query,
           list_transform(regexp_extract_all(query, '\([^)]*\)|[^ ]+'),
               lambda c: list_transform(string_split(regexp_replace(c, '^\(|\)$', '', 'g'), ' OR '),
                                   lambda w: lower(w))) AS clauses
    FROM latest WHERE coalesce(regexp_full_match(query, ' *(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\))(?: +(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\)))* *'), false)
), posts AS (
    SELECT *, list_transform(regexp_extract_all(tweet, '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS tokens
    FROM post_archive
), matched AS (
    SELECT p.*, s.name AS name_, s.query FROM posts p, searches s
    WHERE list_bool_and(list_transform(s.clauses, lambda c: len(list_intersect(c, p.tokens)) > 0))
)
SELECT CAST(id AS VARCHAR) AS id, conversation_id, CAST(created_at AS VARCHAR) || '.0' AS created_at,
       date, timezone, place, tweet, language, CAST(to_json(hashtags) AS VARCHAR) AS hashtags,
       CAST(to_json(cashtags) AS VARCHAR) AS cashtags, CAST(user_id AS VARCHAR) AS user_id, user_id_str,
       username, name, CAST(day AS VARCHAR) AS day, hour, link, CAST(to_json(urls) AS VARCHAR) AS urls,
       CAST(to_json(photos) AS VARCHAR) AS photos, CAST(video AS VARCHAR) AS video, thumbnail,
       CAST(retweet AS VARCHAR) AS retweet, CAST(nlikes AS VARCHAR) AS nlikes,
       CAST(nreplies AS VARCHAR) AS nreplies, CAST(nretweets AS VARCHAR) AS nretweets, quote_url, query AS search, near, geo, source, user_rt_id, user_rt, retweet_id, CAST(to_json(reply_to) AS VARCHAR) AS reply_to,
       retweet_date, translate, trans_src, trans_dest,
       name_ AS character, CAST(timezone('UTC', now()) AS DATE) AS _data_ingest_date
FROM matched
