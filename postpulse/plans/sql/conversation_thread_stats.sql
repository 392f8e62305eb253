-- Threads with at least two distinct posts.
SELECT conversation_id, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS authors,
       epoch_ms(min(created_at)) AS first_post, epoch_ms(max(created_at)) AS last_post,
       count(DISTINCT CASE WHEN len(reply_to) > 0 THEN id END) AS replies
FROM post_archive GROUP BY conversation_id HAVING count(DISTINCT id) >= 2
