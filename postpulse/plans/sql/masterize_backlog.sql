-- Rows the next masterize run would insert, per ingest date and topic.
WITH fresh AS (
    SELECT DISTINCT * FROM raw_posts r
    WHERE r.id IS NULL OR NOT EXISTS (SELECT 1 FROM master_posts m WHERE m.tweet_id = r.id)
)
SELECT _data_ingest_date, character, count(*) AS pending_rows, count(DISTINCT id) AS pending_ids,
       min(CASE WHEN isfinite(TRY_CAST(created_at AS DOUBLE)) AND abs(TRY_CAST(created_at AS DOUBLE)) < 9.2e15 THEN epoch_ms(CAST(round(TRY_CAST(created_at AS DOUBLE)) AS BIGINT)) END) AS oldest_post_time
FROM fresh GROUP BY ALL
