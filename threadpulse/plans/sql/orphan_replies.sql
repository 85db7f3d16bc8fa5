SELECT * FROM comments r
WHERE r.comment_type = 'userReply'
  AND NOT EXISTS (SELECT 1 FROM comments p WHERE p.comment_id = r.in_reply_to AND p.depth IN (1, 2))
