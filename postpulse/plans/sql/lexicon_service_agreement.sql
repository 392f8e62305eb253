-- Sign agreement of lexicon scores with stored scores.
WITH labels AS (SELECT tweet_id, avg(sentiment_score) AS label FROM post_sentiment
           WHERE tweet_id IS NOT NULL GROUP BY tweet_id),
posts AS (
    SELECT DISTINCT m.tweet_id, m.tweet_language, m.tweet_text FROM master_posts m
    WHERE m.tweet_id IS NOT NULL AND m.tweet_text IS NOT NULL AND m.tweet_language IS NOT NULL AND m.tweet_language IN ('en', 'es', 'fr', 'pt', 'ja')
), lp AS (SELECT p.*, l.label FROM posts p JOIN labels l ON p.tweet_id = l.tweet_id),
lexicon AS (
    SELECT language, lower(trim(term, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS term, avg(weight) AS weight
    FROM sentiment_lexicon WHERE weight IS NOT NULL GROUP BY 1, 2
), tok AS (
    SELECT tweet_id, tweet_language, tweet_text,
           unnest(list_transform(regexp_extract_all(tweet_text, '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS token
    FROM lp
), hits AS (
    SELECT k.tweet_id, k.tweet_language, k.tweet_text, avg(l.weight) AS score
    FROM tok k JOIN lexicon l ON l.language = k.tweet_language AND l.term = k.token GROUP BY 1, 2, 3
), s AS (
    SELECT lp.*, coalesce(h.score, 0.0) AS lex FROM lp LEFT JOIN hits h
      ON lp.tweet_id = h.tweet_id AND lp.tweet_language = h.tweet_language AND lp.tweet_text = h.tweet_text
)
SELECT tweet_language, count(*) AS posts, count(*) FILTER (WHERE sign(lex) = sign(label)) AS agree,
       (count(*) FILTER (WHERE sign(lex) = sign(label))) / count(*) AS agreement,
       avg(abs(lex - label)) AS mean_abs_diff
FROM s GROUP BY tweet_language
