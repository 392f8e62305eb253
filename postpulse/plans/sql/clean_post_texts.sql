-- The master cleaning of each distinct (id, text).
WITH t AS (SELECT DISTINCT id, tweet FROM raw_posts WHERE tweet IS NOT NULL)
SELECT id, tweet, trim(regexp_replace(tweet, '@[A-Za-z0-9_]+', '', 'g'), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS clean_text,
       CAST(length(trim(regexp_replace(tweet, '@[A-Za-z0-9_]+', '', 'g'), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS BIGINT) AS clean_length,
       CAST(len(regexp_extract_all(tweet, '@[A-Za-z0-9_]+')) AS BIGINT) AS mentions_removed
FROM t
