-- Retweet and reply shares among distinct posts per topic.
WITH p AS (
    SELECT character, id,
           bool_or(coalesce(lower(retweet) = 'true', false)) AS rt,
           bool_or(coalesce(trim(reply_to, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) NOT IN ('[]', 'None', ''), false)) AS re
    FROM raw_posts WHERE id IS NOT NULL GROUP BY ALL
)
SELECT character, count(*) AS posts, count(*) FILTER (WHERE rt) AS retweets,
       count(*) FILTER (WHERE re) AS replies,
       (count(*) FILTER (WHERE rt)) / count(*) AS retweet_share,
       (count(*) FILTER (WHERE re)) / count(*) AS reply_share
FROM p GROUP BY character
