-- Rows, distinct posts and zero scores per scoring date; full when 150 or more rows.
SELECT _data_sentiment_date, count(*) AS rows, count(DISTINCT tweet_id) AS distinct_ids,
       count(*) FILTER (WHERE sentiment_score = 0) AS zero_scores, count(*) >= 150 AS budget_full
FROM post_sentiment GROUP BY _data_sentiment_date
