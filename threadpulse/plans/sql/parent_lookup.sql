SELECT r.comment_id AS reply_id, r.create_date AS reply_create_date, p.comment_id AS parent_id,
       p.user_id AS parent_user_id, p.depth AS parent_depth, p.in_reply_to AS parent_in_reply_to,
       p.create_date AS parent_create_date, r.create_date - p.create_date AS gap_seconds
FROM comments r JOIN comments p ON p.comment_id = r.in_reply_to
WHERE r.comment_type = 'userReply' AND p.depth IN (1, 2)
