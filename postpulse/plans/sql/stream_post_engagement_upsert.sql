-- Highest counters seen per archive id.
SELECT id, epoch_ms(min(created_at)) AS created_at, count(*) AS captures, max(nlikes) AS nlikes,
       max(nreplies) AS nreplies, max(nretweets) AS nretweets
FROM post_archive GROUP BY id
