-- The last line of each exact name, and whether its query uses supported syntax.
SELECT name, query, line_no,
       coalesce(regexp_full_match(query, ' *(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\))(?: +(?:[\p{L}\p{N}_]+|\([\p{L}\p{N}_]+(?: OR [\p{L}\p{N}_]+)*\)))* *'), false) AS supported
FROM search_catalog
QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1
