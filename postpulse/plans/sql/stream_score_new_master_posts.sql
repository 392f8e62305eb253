-- Each new master id in the queue languages scored once, from its smallest (text, language).
WITH firsts AS (
    SELECT tweet_id, min((tweet_text, tweet_language)) AS p FROM master_posts m
    WHERE tweet_id IS NOT NULL AND tweet_text IS NOT NULL AND tweet_language IN ('en', 'es', 'fr', 'pt', 'ja')
      AND NOT EXISTS (SELECT 1 FROM post_sentiment s WHERE s.tweet_id = m.tweet_id)
    GROUP BY tweet_id
), posts AS (SELECT tweet_id, p[1] AS tweet_text, p[2] AS tweet_language FROM firsts),
lexicon AS (
    SELECT language, lower(trim(term, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS term, avg(weight) AS weight
    FROM sentiment_lexicon WHERE weight IS NOT NULL GROUP BY 1, 2
), tok AS (
    SELECT tweet_id, tweet_language,
           unnest(list_transform(regexp_extract_all(tweet_text, '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS token
    FROM posts
), hits AS (
    SELECT k.tweet_id, avg(l.weight) AS s, avg(abs(l.weight)) AS m
    FROM tok k JOIN lexicon l ON l.language = k.tweet_language AND l.term = k.token GROUP BY 1
)
SELECT p.tweet_id, coalesce(h.s, 0.0) AS sentiment_score, coalesce(h.m, 0.0) AS sentiment_magnitude,
       CAST(timezone('UTC', now()) AS DATE) AS _data_sentiment_date
FROM posts p LEFT JOIN hits h ON p.tweet_id = h.tweet_id
