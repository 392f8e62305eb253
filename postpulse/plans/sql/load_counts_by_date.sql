-- Rows and distinct ids per layer and audit date, with running totals.
WITH c AS (
    SELECT 'raw_posts' AS table_name, _data_ingest_date AS audit_date, count(*) AS row_count,
           count(DISTINCT id) AS distinct_ids FROM raw_posts GROUP BY 2
    UNION ALL
    SELECT 'master_posts', _data_master_date, count(*), count(DISTINCT tweet_id) FROM master_posts GROUP BY 2
    UNION ALL
    SELECT 'post_sentiment', _data_sentiment_date, count(*), count(DISTINCT tweet_id) FROM post_sentiment GROUP BY 2
)
SELECT table_name, audit_date, row_count, distinct_ids,
       CAST(sum(row_count) OVER (PARTITION BY table_name ORDER BY audit_date ASC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_rows
FROM c
