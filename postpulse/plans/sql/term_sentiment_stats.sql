-- Mean stored score of posts containing each word, per language.
WITH labels AS (SELECT tweet_id, avg(sentiment_score) AS label FROM post_sentiment
           WHERE tweet_id IS NOT NULL GROUP BY tweet_id),
posts AS (
    SELECT DISTINCT m.tweet_id, m.tweet_language, m.tweet_text FROM master_posts m
    WHERE m.tweet_id IS NOT NULL AND m.tweet_text IS NOT NULL AND m.tweet_language IS NOT NULL 
), lp AS (SELECT p.*, l.label FROM posts p JOIN labels l ON p.tweet_id = l.tweet_id), tok AS (
    SELECT DISTINCT tweet_id, tweet_language, tweet_text, label,
           unnest(list_transform(regexp_extract_all(tweet_text, '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS token
    FROM lp
), terms AS (SELECT DISTINCT language, lower(trim(term, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS term FROM sentiment_lexicon)
SELECT k.tweet_language, k.token, count(*) AS posts, avg(k.label) AS avg_label,
       bool_or(t.term IS NOT NULL) AS in_lexicon
FROM tok k LEFT JOIN terms t ON t.language = k.tweet_language AND t.term = k.token
GROUP BY k.tweet_language, k.token HAVING count(*) >= 30
