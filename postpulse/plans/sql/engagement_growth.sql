-- Likes gained between the first and last collection date.
WITH per_date AS (
    SELECT id, _data_ingest_date, count(*) AS observations,
           max(CASE WHEN regexp_full_match(nlikes, '[+-]?[0-9]+') THEN TRY_CAST(nlikes AS BIGINT) END) AS likes, max(CASE WHEN regexp_full_match(nreplies, '[+-]?[0-9]+') THEN TRY_CAST(nreplies AS BIGINT) END) AS replies,
           max(CASE WHEN regexp_full_match(nretweets, '[+-]?[0-9]+') THEN TRY_CAST(nretweets AS BIGINT) END) AS retweets
    FROM raw_posts WHERE id IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT id, min(_data_ingest_date) AS first_date, max(_data_ingest_date) AS last_date
    FROM per_date GROUP BY id HAVING count(*) >= 2
)
SELECT s.id, s.first_date, s.last_date, f.likes AS first_likes, l.likes AS last_likes,
       l.likes - f.likes AS like_gain, CAST(date_diff('day', s.first_date, s.last_date) AS INTEGER) AS days_between
FROM spans s
JOIN per_date f ON f.id = s.id AND f._data_ingest_date = s.first_date
JOIN per_date l ON l.id = s.id AND l._data_ingest_date = s.last_date
