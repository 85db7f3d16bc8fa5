WITH a AS (
  SELECT create_date - create_date % 86400 AS w, comment_id, min(user_id) AS user_id, min(in_reply_to) AS parent_id
  FROM comments WHERE depth = 2 GROUP BY 1, 2),
b AS (
  SELECT create_date - create_date % 86400 AS w, in_reply_to AS comment_id, count(*) AS n
  FROM comments WHERE comment_type = 'userReply' GROUP BY 1, 2)
SELECT make_timestamp(coalesce(a.w, b.w) * 1000000) AS window_start, coalesce(a.comment_id, b.comment_id) AS comment_id,
       a.user_id, a.parent_id, coalesce(b.n, 0) AS replies
FROM a FULL OUTER JOIN b ON a.w = b.w AND a.comment_id = b.comment_id
