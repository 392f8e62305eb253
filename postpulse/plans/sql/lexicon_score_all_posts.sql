-- Every distinct (id, text, language) of the queue languages scored with the lexicon.
WITH posts AS (
    SELECT DISTINCT tweet_id, tweet_text, tweet_language FROM master_posts
    WHERE tweet_language IN ('en', 'es', 'fr', 'pt', 'ja') AND tweet_text IS NOT NULL
), lexicon AS (
    SELECT language, lower(trim(term, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS term, avg(weight) AS weight
    FROM sentiment_lexicon WHERE weight IS NOT NULL GROUP BY 1, 2
), tokens AS (
    SELECT tweet_id, tweet_text, tweet_language,
           unnest(list_transform(regexp_extract_all(tweet_text, '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS token
    FROM posts
), hits AS (
    SELECT k.tweet_id, k.tweet_text, k.tweet_language, avg(l.weight) AS score,
           avg(abs(l.weight)) AS magnitude, count(*) AS matched
    FROM tokens k JOIN lexicon l ON l.language = k.tweet_language AND l.term = k.token
    GROUP BY 1, 2, 3
)
SELECT p.tweet_id, p.tweet_text, p.tweet_language, coalesce(h.score, 0.0) AS sentiment_score,
       coalesce(h.magnitude, 0.0) AS sentiment_magnitude, coalesce(h.matched, 0) AS matched_terms
FROM posts p LEFT JOIN hits h
  ON p.tweet_id IS NOT DISTINCT FROM h.tweet_id AND p.tweet_text = h.tweet_text
 AND p.tweet_language = h.tweet_language
