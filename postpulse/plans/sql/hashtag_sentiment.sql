-- Tags on at least twenty scored posts.
WITH t AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS tweet_id,
           unnest(list_distinct(list_filter(list_transform(hashtags,
               lambda e: lower(regexp_replace(trim(e, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '^#', ''))), lambda x: length(x) > 0))) AS tag
    FROM post_archive
), s AS (SELECT s.*, t.tag FROM post_sentiment s JOIN t ON s.tweet_id = t.tweet_id)
SELECT tag, count(DISTINCT tweet_id) AS posts, count(*) AS scores,
       avg(CASE WHEN sentiment_score <> 0 THEN sentiment_score END) AS avg_score, avg(CASE WHEN sentiment_score <> 0 THEN sentiment_magnitude END) AS avg_magnitude
FROM s GROUP BY tag HAVING count(DISTINCT tweet_id) >= 20
