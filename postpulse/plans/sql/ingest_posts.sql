-- Brute force: valid requests against every archive row, newest 1,000 per request.
WITH r AS (
    SELECT *, date IS NOT NULL AND date <> '' AS has_date,
           start_date IS NOT NULL AND start_date <> '' AS has_start,
           end_date IS NOT NULL AND end_date <> '' AS has_end
    FROM search_requests
), valid AS (
    SELECT request_id, character, search_query,
           list_transform(regexp_extract_all(search_query, '\([^)]*\)|[^ ]+'),
               lambda c: list_transform(string_split(regexp_replace(c, '^\(|\)$', '', 'g'), ' OR '),
                                   lambda w: lower(w))) AS clauses,
           CASE WHEN has_date THEN strptime(date || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
                WHEN has_start THEN strptime(start_date, '%Y-%m-%d %H:%M:%S') END AS since,
           CASE WHEN has_date THEN strptime(date || ' 23:59:59', '%Y-%m-%d %H:%M:%S')
                WHEN has_end THEN strptime(end_date, '%Y-%m-%d %H:%M:%S') END AS until
    FROM r
    WHERE character IS NOT NULL AND search_query IS NOT NULL
      AND NOT (has_date AND (has_start OR has_end))
      AND coalesce(regexp_full_match(search_query, ' *(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\))(?: +(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\)))* *'), false)
      AND NOT ((has_date AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL))
            OR (has_start AND NOT (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                   AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
            OR (has_end AND NOT (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                 AND try_strptime(end_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)))
), posts AS (
    SELECT *, list_transform(regexp_extract_all(tweet, '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS tokens
    FROM post_archive
), matched AS (
    SELECT p.*, v.request_id, v.character AS req_character, v.search_query AS req_query,
           row_number() OVER (PARTITION BY v.request_id
                              ORDER BY p.created_at DESC, p.id ASC, p.nlikes DESC, p.nreplies DESC,
                                       p.nretweets DESC) AS rn
    FROM posts p, valid v
    WHERE list_bool_and(list_transform(v.clauses, lambda c: len(list_intersect(c, p.tokens)) > 0))
      AND (v.since IS NULL OR epoch_ms(p.created_at) >= v.since)
      AND (v.until IS NULL OR epoch_ms(p.created_at) < v.until + INTERVAL 1 SECOND)
)
SELECT CAST(id AS VARCHAR) AS id, conversation_id, CAST(created_at AS VARCHAR) || '.0' AS created_at,
       date, timezone, place, tweet, language, CAST(to_json(hashtags) AS VARCHAR) AS hashtags,
       CAST(to_json(cashtags) AS VARCHAR) AS cashtags, CAST(user_id AS VARCHAR) AS user_id, user_id_str,
       username, name, CAST(day AS VARCHAR) AS day, hour, link, CAST(to_json(urls) AS VARCHAR) AS urls,
       CAST(to_json(photos) AS VARCHAR) AS photos, CAST(video AS VARCHAR) AS video, thumbnail,
       CAST(retweet AS VARCHAR) AS retweet, CAST(nlikes AS VARCHAR) AS nlikes,
       CAST(nreplies AS VARCHAR) AS nreplies, CAST(nretweets AS VARCHAR) AS nretweets, quote_url, req_query AS search, near, geo, source, user_rt_id, user_rt, retweet_id, CAST(to_json(reply_to) AS VARCHAR) AS reply_to,
       retweet_date, translate, trans_src, trans_dest,
       req_character AS character, DATE '2026-07-01' AS _data_ingest_date
FROM matched WHERE rn <= 1000
