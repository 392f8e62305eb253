-- Top 20 tags per topic over distinct posts.
WITH t AS (
    SELECT DISTINCT character, id, unnest(list_distinct(list_filter(list_transform(regexp_extract_all(hashtags, '''([^'']*)''', 1), lambda e: lower(regexp_replace(trim(e, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '^#', ''))), lambda t: length(t) > 0))) AS tag FROM raw_posts WHERE id IS NOT NULL
), c AS (SELECT character, tag, count(*) AS posts FROM t GROUP BY ALL)
SELECT character, CAST(rank AS INTEGER) AS rank, tag, posts FROM (
    SELECT *, row_number() OVER (PARTITION BY character ORDER BY posts DESC, tag ASC) AS rank FROM c
) WHERE rank <= 20
