SELECT comment_id, user_id, in_reply_to, create_date FROM comments WHERE depth = 2
