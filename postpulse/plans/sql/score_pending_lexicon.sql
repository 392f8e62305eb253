-- The first 150 queue rows scored with the lexicon of their language.
WITH unscored AS (
    SELECT DISTINCT * FROM master_posts m
    WHERE NOT EXISTS (SELECT 1 FROM post_sentiment s WHERE s.tweet_id = m.tweet_id)
), ranked AS (
    SELECT tweet_id, tweet_text, tweet_language, scrap_search_character,
           CAST(length(tweet_text) AS BIGINT) AS tweet_length,
           row_number() OVER (PARTITION BY tweet_language, scrap_search_character
                              ORDER BY length(tweet_text) DESC NULLS LAST, tweet_id ASC NULLS LAST,
                                       tweet_text ASC NULLS LAST) AS part_rank
    FROM unscored
), queue AS (
    SELECT * FROM ranked
    WHERE part_rank <= 100 AND tweet_language IN ('en', 'es', 'fr', 'pt', 'ja') AND tweet_length < 400
), taken AS (
    SELECT * FROM queue
    ORDER BY part_rank DESC, tweet_language ASC NULLS LAST, scrap_search_character ASC NULLS LAST
    LIMIT 150
), lexicon AS (
    SELECT language, lower(trim(term, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS term, avg(weight) AS weight
    FROM sentiment_lexicon WHERE weight IS NOT NULL GROUP BY 1, 2
), tokens AS (
    SELECT tweet_language, scrap_search_character, part_rank,
           unnest(list_transform(regexp_extract_all(tweet_text, '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS token
    FROM taken
), hits AS (
    SELECT k.tweet_language, k.scrap_search_character, k.part_rank,
           avg(l.weight) AS score, avg(abs(l.weight)) AS magnitude
    FROM tokens k JOIN lexicon l ON l.language = k.tweet_language AND l.term = k.token
    GROUP BY 1, 2, 3
)
SELECT t.tweet_id, coalesce(h.score, 0.0) AS sentiment_score,
       coalesce(h.magnitude, 0.0) AS sentiment_magnitude, DATE '2026-07-01' AS _data_sentiment_date
FROM taken t LEFT JOIN hits h
  ON t.tweet_language = h.tweet_language
 AND t.scrap_search_character IS NOT DISTINCT FROM h.scrap_search_character
 AND t.part_rank = h.part_rank
