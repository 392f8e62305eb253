-- Days between creation (UTC) and ingest, per ingest date.
SELECT _data_ingest_date,
       CAST(date_diff('day', CAST(CASE WHEN isfinite(TRY_CAST(created_at AS DOUBLE)) AND abs(TRY_CAST(created_at AS DOUBLE)) < 9.2e15 THEN epoch_ms(CAST(round(TRY_CAST(created_at AS DOUBLE)) AS BIGINT)) END AS DATE), _data_ingest_date) AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM raw_posts GROUP BY ALL
