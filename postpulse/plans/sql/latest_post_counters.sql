-- Latest readable counters of each collected post.
WITH per_date AS (
    SELECT id, _data_ingest_date, count(*) AS observations,
           max(CASE WHEN regexp_full_match(nlikes, '[+-]?[0-9]+') THEN TRY_CAST(nlikes AS BIGINT) END) AS likes, max(CASE WHEN regexp_full_match(nreplies, '[+-]?[0-9]+') THEN TRY_CAST(nreplies AS BIGINT) END) AS replies,
           max(CASE WHEN regexp_full_match(nretweets, '[+-]?[0-9]+') THEN TRY_CAST(nretweets AS BIGINT) END) AS retweets
    FROM raw_posts WHERE id IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT id, min(_data_ingest_date) AS first_seen, max(_data_ingest_date) AS last_seen,
           CAST(sum(observations) AS BIGINT) AS observations
    FROM per_date GROUP BY id
)
SELECT s.id, s.first_seen, s.last_seen, s.observations, p.likes, p.replies, p.retweets
FROM spans s JOIN per_date p ON p.id = s.id AND p._data_ingest_date = s.last_seen
