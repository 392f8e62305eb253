-- Topic days without raw rows between the first and last ingest date.
WITH topics AS (
    SELECT name AS character FROM search_catalog
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1 AND length(query) > 0
), days AS (
    SELECT CAST(unnest(generate_series(min(_data_ingest_date), max(_data_ingest_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM raw_posts
)
SELECT t.character, d.day, strftime(d.day - INTERVAL 1 DAY, '%Y-%m-%d') AS backfill_date
FROM topics t, days d
WHERE NOT EXISTS (SELECT 1 FROM raw_posts r WHERE r.character = t.character AND r._data_ingest_date = d.day)
