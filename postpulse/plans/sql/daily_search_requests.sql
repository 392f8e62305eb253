-- One request per latest catalog line for the day before 2026-07-01.
WITH latest AS (
    SELECT name, query FROM search_catalog
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1
)
SELECT name AS character, query AS search_query, '2026-06-30' AS date,
       TIMESTAMP '2026-06-30 00:00:00' AS since, TIMESTAMP '2026-06-30 23:59:59' AS until,
       CASE WHEN name IS NULL THEN 'missing character'
            WHEN query IS NULL THEN 'missing search_query'
            WHEN NOT coalesce(regexp_full_match(query, ' *(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\))(?: +(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\)))* *'), false) THEN 'unsupported query'
       END AS error
FROM latest
