-- Distinct posts and (post, link) pairs per linked host.
WITH l AS (SELECT DISTINCT id, unnest(urls) AS url FROM post_archive),
h AS (
    SELECT id, url, regexp_replace(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '^www\.', '') AS host
    FROM l WHERE contains(url, '://')
)
SELECT host, count(DISTINCT id) AS posts, count(*) AS links FROM h GROUP BY host
