-- Top 10 authors per topic by distinct posts.
WITH u AS (
    SELECT character, user_id, count(DISTINCT id) AS posts, min(username) AS username
    FROM raw_posts WHERE id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT character, CAST(rank AS INTEGER) AS rank, user_id, username, posts FROM (
    SELECT *, row_number() OVER (PARTITION BY character ORDER BY posts DESC, user_id ASC) AS rank FROM u
) WHERE rank <= 10
