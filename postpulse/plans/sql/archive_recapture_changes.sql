-- Archive ids with several rows and how their counters moved.
WITH d AS (SELECT id, count(*) AS distinct_captures FROM (SELECT DISTINCT * FROM post_archive) GROUP BY id)
SELECT a.id, count(*) AS captures, any_value(d.distinct_captures) AS distinct_captures,
       min(nlikes) AS min_likes, max(nlikes) AS max_likes, max(nlikes) - min(nlikes) AS likes_gain,
       max(nretweets) - min(nretweets) AS retweets_gain, count(DISTINCT tweet) > 1 AS text_changed
FROM post_archive a JOIN d ON a.id = d.id
GROUP BY a.id HAVING count(*) >= 2
