WITH d AS (
  SELECT create_date - (create_date - 345600) % 604800 AS w, in_reply_to AS parent_id, create_date - create_date % 86400 AS day, count(*) AS n
  FROM comments WHERE comment_type = 'userReply' GROUP BY 1, 2, 3)
SELECT make_timestamp(w * 1000000) AS window_start, parent_id, make_timestamp(max(day) * 1000000) AS last_day,
       arg_max(n, day) AS n_replies
FROM d GROUP BY w, parent_id
