-- Brute force: every archive row against every supported latest search.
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
    SELECT id, min(created_at) OVER (PARTITION BY id) AS created_at,
           list_transform(regexp_extract_all(tweet, '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS tokens
    FROM post_archive
)
SELECT p.id, s.name AS character, s.query AS search_query, epoch_ms(min(p.created_at)) AS created_at
FROM posts p, searches s
WHERE list_bool_and(list_transform(s.clauses, lambda c: len(list_intersect(c, p.tokens)) > 0))
GROUP BY p.id, s.name, s.query
