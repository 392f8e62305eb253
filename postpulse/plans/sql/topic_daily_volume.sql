-- Observations, distinct posts and authors per topic and creation day.
SELECT character, CAST(CASE WHEN isfinite(TRY_CAST(created_at AS DOUBLE)) AND abs(TRY_CAST(created_at AS DOUBLE)) < 9.2e15 THEN epoch_ms(CAST(round(TRY_CAST(created_at AS DOUBLE)) AS BIGINT)) END AS DATE) AS day, count(*) AS observations,
       count(DISTINCT id) AS distinct_posts, count(DISTINCT user_id) AS distinct_users
FROM raw_posts GROUP BY ALL
