SELECT make_timestamp((create_date - create_date % 86400) * 1000000) AS window_start, in_reply_to AS parent_id, count(*) AS n_replies
FROM comments WHERE comment_type = 'userReply' GROUP BY 1, 2
