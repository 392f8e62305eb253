-- Distinct raw rows whose id is NULL or not yet mastered, converted, dated 2026-07-01.
WITH fresh AS (
    SELECT DISTINCT * FROM raw_posts r
    WHERE r.id IS NULL OR NOT EXISTS (SELECT 1 FROM master_posts m WHERE m.tweet_id = r.id)
)
SELECT id AS tweet_id,
       CASE WHEN isfinite(TRY_CAST(created_at AS DOUBLE)) AND abs(TRY_CAST(created_at AS DOUBLE)) < 9.2e15
            THEN epoch_ms(CAST(round(TRY_CAST(created_at AS DOUBLE)) AS BIGINT)) END AS tweet_time,
       trim(regexp_replace(tweet, '@[A-Za-z0-9_]+', '', 'g'), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS tweet_text,
       language AS tweet_language,
       CASE WHEN regexp_full_match(nlikes, '[+-]?[0-9]+') THEN TRY_CAST(nlikes AS BIGINT) END AS tweet_likes,
       CASE WHEN regexp_full_match(nreplies, '[+-]?[0-9]+') THEN TRY_CAST(nreplies AS BIGINT) END AS tweet_replies,
       CASE WHEN regexp_full_match(nretweets, '[+-]?[0-9]+') THEN TRY_CAST(nretweets AS BIGINT) END AS tweet_retweets,
       search AS scrap_search_query, character AS scrap_search_character, _data_ingest_date,
       DATE '2026-07-01' AS _data_master_date
FROM fresh
