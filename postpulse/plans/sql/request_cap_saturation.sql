-- Matches per valid request and whether the 1,000 cap cut any off.
WITH r AS (
    SELECT *, date IS NOT NULL AND date <> '' AS has_date,
           start_date IS NOT NULL AND start_date <> '' AS has_start,
           end_date IS NOT NULL AND end_date <> '' AS has_end
    FROM search_requests
), valid AS (
    SELECT request_id,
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
    SELECT id, created_at, nlikes, nreplies, nretweets,
           list_transform(regexp_extract_all(tweet, '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS tokens
    FROM post_archive
), m AS (
    SELECT v.request_id, p.id, p.created_at,
           row_number() OVER (PARTITION BY v.request_id ORDER BY p.created_at DESC, p.id ASC, p.nlikes DESC,
                              p.nreplies DESC, p.nretweets DESC) AS rn
    FROM posts p, valid v
    WHERE list_bool_and(list_transform(v.clauses, lambda c: len(list_intersect(c, p.tokens)) > 0))
      AND (v.since IS NULL OR epoch_ms(p.created_at) >= v.since)
      AND (v.until IS NULL OR epoch_ms(p.created_at) < v.until + INTERVAL 1 SECOND)
), c AS (
    SELECT request_id, count(*) AS matched, count(DISTINCT id) AS matched_ids,
           min(CASE WHEN rn <= 1000 THEN created_at END) AS oldest FROM m GROUP BY 1
)
SELECT v.request_id, coalesce(c.matched, 0) AS matched, coalesce(c.matched_ids, 0) AS matched_ids,
       coalesce(c.matched, 0) > 1000 AS capped, least(coalesce(c.matched, 0), 1000) AS loaded,
       epoch_ms(c.oldest) AS oldest_loaded
FROM valid v LEFT JOIN c ON v.request_id = c.request_id
