-- First failure of each logged request, or its resolved bounds.
WITH r AS (
    SELECT *,
           date IS NOT NULL AND date <> '' AS has_date,
           start_date IS NOT NULL AND start_date <> '' AS has_start,
           end_date IS NOT NULL AND end_date <> '' AS has_end
    FROM search_requests
), checked AS (
    SELECT *,
        CASE WHEN character IS NULL THEN 'missing character'
             WHEN search_query IS NULL THEN 'missing search_query'
             WHEN has_date AND has_start THEN 'date with start_date'
             WHEN has_date AND has_end THEN 'date with end_date'
             WHEN NOT coalesce(regexp_full_match(search_query, ' *(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\))(?: +(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\)))* *'), false) THEN 'unsupported query'
             WHEN (has_date AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL))
               OR (has_start AND NOT (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                      AND try_strptime(start_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
               OR (has_end AND NOT (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                    AND try_strptime(end_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
             THEN 'bad date'
        END AS error
    FROM r
)
SELECT request_id, error IS NULL AS valid, error,
       CASE WHEN error IS NULL THEN
            CASE WHEN has_date THEN strptime(date || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
                 WHEN has_start THEN strptime(start_date, '%Y-%m-%d %H:%M:%S') END
       END AS since,
       CASE WHEN error IS NULL THEN
            CASE WHEN has_date THEN strptime(date || ' 23:59:59', '%Y-%m-%d %H:%M:%S')
                 WHEN has_end THEN strptime(end_date, '%Y-%m-%d %H:%M:%S') END
       END AS until
FROM checked
