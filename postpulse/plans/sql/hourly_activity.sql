-- Distinct posts per language, ISO weekday and hour of creation, in UTC.
SELECT language, CAST(isodow(epoch_ms(created_at)) AS INTEGER) AS weekday,
       CAST(hour(epoch_ms(created_at)) AS INTEGER) AS hour, count(DISTINCT id) AS posts
FROM post_archive GROUP BY ALL
