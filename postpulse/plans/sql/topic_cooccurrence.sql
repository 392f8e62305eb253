-- Unordered topic pairs sharing a post (self-join for the statement).
WITH t AS (SELECT DISTINCT id, character FROM raw_posts WHERE id IS NOT NULL)
SELECT a.character AS topic_a, b.character AS topic_b, count(*) AS shared_posts
FROM t a JOIN t b ON a.id = b.id AND a.character < b.character
GROUP BY ALL
