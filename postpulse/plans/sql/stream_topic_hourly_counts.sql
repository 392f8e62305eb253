-- Hourly collection counts per topic by creation hour.
WITH t AS (SELECT character, id, date_trunc('hour', CASE WHEN isfinite(TRY_CAST(created_at AS DOUBLE)) AND abs(TRY_CAST(created_at AS DOUBLE)) < 9.2e15 THEN epoch_ms(CAST(round(TRY_CAST(created_at AS DOUBLE)) AS BIGINT)) END) AS window_start FROM raw_posts)
SELECT character, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS observations,
       count(DISTINCT id) AS distinct_posts
FROM t WHERE window_start IS NOT NULL GROUP BY character, window_start
