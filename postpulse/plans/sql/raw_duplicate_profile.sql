-- Repetition per topic and ingest date.
WITH ids AS (
    SELECT character, _data_ingest_date, id,
           count(DISTINCT (nlikes, nreplies, nretweets)) AS triples
    FROM raw_posts WHERE id IS NOT NULL GROUP BY ALL
), d AS (
    SELECT character, _data_ingest_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM raw_posts) GROUP BY ALL
), r AS (
    SELECT character, _data_ingest_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
           count(*) FILTER (WHERE id IS NULL) AS null_id_rows
    FROM raw_posts GROUP BY ALL
), c AS (
    SELECT character, _data_ingest_date, count(*) FILTER (WHERE triples >= 2) AS changed_ids
    FROM ids GROUP BY ALL
)
SELECT r.character, r._data_ingest_date, r.rows, d.distinct_rows, r.distinct_ids,
       coalesce(c.changed_ids, 0) AS changed_ids, r.null_id_rows
FROM r JOIN d ON r.character IS NOT DISTINCT FROM d.character AND r._data_ingest_date IS NOT DISTINCT FROM d._data_ingest_date
LEFT JOIN c ON r.character IS NOT DISTINCT FROM c.character AND r._data_ingest_date IS NOT DISTINCT FROM c._data_ingest_date
