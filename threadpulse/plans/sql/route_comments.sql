SELECT * FROM (
  SELECT comment_id, depth, comment_type,
         CASE WHEN depth = 1 THEN 'depth1' WHEN depth = 2 THEN 'depth2'
              WHEN comment_type = 'userReply' THEN 'reply' END AS branch
  FROM comments) WHERE branch IS NOT NULL
