WITH c AS (SELECT *, create_date - create_date % 86400 AS w FROM comments),
hop AS (
  SELECT r.w, r.comment_id AS source_id, p.comment_id AS parent_id, p.user_id, p.depth, p.in_reply_to
  FROM c r JOIN c p ON p.comment_id = r.in_reply_to
  WHERE r.comment_type = 'userReply' AND p.depth IN (1, 2)),
credit AS (
  SELECT w, user_id, 'likes' AS kind, comment_id AS source_comment_id, comment_id AS credited_id, 1 AS credited_depth,
         recommendations * CASE WHEN editors_selection THEN 11 ELSE 10 END AS tenths,
         recommendations * CASE WHEN editors_selection THEN 33 ELSE 30 END AS points
  FROM c WHERE depth = 1
  UNION ALL SELECT w, user_id, 'entry', comment_id, comment_id, 2, 0, 0 FROM c WHERE depth = 2
  UNION ALL SELECT w, user_id, 'reply', source_id, parent_id, depth, 0, 70 FROM hop
  UNION ALL SELECT h.w, g.user_id, 'root', h.source_id, g.comment_id, 1, 0, 70
            FROM hop h JOIN c g ON g.comment_id = h.in_reply_to
            WHERE h.depth = 2 AND g.depth = 1),
ids AS (
  SELECT w, credited_id AS root_id FROM credit
  WHERE kind <> 'entry' AND credited_id IN (SELECT comment_id FROM c WHERE depth = 1)),
authors AS (SELECT comment_id AS root_id, min(user_id) AS user_id FROM c WHERE depth = 1 GROUP BY 1)
SELECT make_timestamp(i.w * 1000000) AS window_start, i.root_id, a.user_id,
       CAST(coalesce(sum(cr.tenths) FILTER (WHERE cr.kind = 'likes'), 0) AS DOUBLE) / 10 AS likes,
       CAST(count(*) FILTER (WHERE cr.kind IN ('reply', 'root')) AS BIGINT) AS replies
FROM (SELECT DISTINCT w, root_id FROM ids) i
JOIN credit cr ON cr.w = i.w AND cr.credited_id = i.root_id
LEFT JOIN authors a ON a.root_id = i.root_id
GROUP BY i.w, i.root_id, a.user_id
