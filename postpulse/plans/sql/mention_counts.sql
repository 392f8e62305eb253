-- Top 100 handles over distinct (id, text).
WITH t AS (SELECT DISTINCT id, tweet FROM raw_posts WHERE id IS NOT NULL),
m AS (SELECT id, lower(unnest(regexp_extract_all(tweet, '@([A-Za-z0-9_]+)', 1))) AS handle FROM t),
c AS (SELECT handle, count(DISTINCT id) AS posts, count(*) AS mentions FROM m GROUP BY handle)
SELECT CAST(rank AS INTEGER) AS rank, handle, posts, mentions FROM (
    SELECT *, row_number() OVER (ORDER BY posts DESC, handle ASC) AS rank FROM c
) WHERE rank <= 100
