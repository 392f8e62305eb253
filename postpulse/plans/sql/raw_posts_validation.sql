-- Raw rows with at least one conversion problem, problems in fixed order.
WITH checked AS (
    SELECT id, created_at, nlikes, nreplies, nretweets, character, _data_ingest_date,
           list_filter([
               CASE WHEN id IS NULL THEN 'null_id' END,
               CASE WHEN id IS NOT NULL AND NOT regexp_full_match(id, '[0-9]{1,19}') THEN 'bad_id' END,
               CASE WHEN NOT coalesce(isfinite(TRY_CAST(created_at AS DOUBLE)), false) THEN 'bad_created_at' END,
               CASE WHEN NOT coalesce(regexp_full_match(nlikes, '[+-]?[0-9]+'), false) THEN 'bad_nlikes' END,
               CASE WHEN NOT coalesce(regexp_full_match(nreplies, '[+-]?[0-9]+'), false) THEN 'bad_nreplies' END,
               CASE WHEN NOT coalesce(regexp_full_match(nretweets, '[+-]?[0-9]+'), false) THEN 'bad_nretweets' END,
               CASE WHEN tweet IS NULL OR length(trim(tweet, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = 0 THEN 'empty_text' END
           ], lambda p: p IS NOT NULL) AS problems
    FROM raw_posts
)
SELECT * FROM checked WHERE len(problems) > 0
