-- Lexicon scores of every distinct text that waits for a score, with the posts that hold it.
WITH posts AS (
    SELECT tweet_text, tweet_language, count(DISTINCT tweet_id) AS posts FROM master_posts m
    WHERE tweet_language IN ('en', 'es', 'fr', 'pt', 'ja') AND length(tweet_text) < 400
      AND NOT EXISTS (SELECT 1 FROM post_sentiment s WHERE s.tweet_id = m.tweet_id)
    GROUP BY 1, 2
), lexicon AS (
    SELECT language, lower(trim(term, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS term, avg(weight) AS weight
    FROM sentiment_lexicon WHERE weight IS NOT NULL GROUP BY 1, 2
), tokens AS (
    SELECT tweet_text, tweet_language,
           unnest(list_transform(regexp_extract_all(tweet_text, '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS token
    FROM posts
), hits AS (
    SELECT k.tweet_text, k.tweet_language, avg(l.weight) AS score, avg(abs(l.weight)) AS magnitude
    FROM tokens k JOIN lexicon l ON l.language = k.tweet_language AND l.term = k.token
    GROUP BY 1, 2
)
SELECT p.tweet_text, p.tweet_language, coalesce(h.score, 0.0) AS sentiment_score,
       coalesce(h.magnitude, 0.0) AS sentiment_magnitude, p.posts
FROM posts p LEFT JOIN hits h ON p.tweet_text = h.tweet_text AND p.tweet_language = h.tweet_language
