-- Points in hundredths: 30 per like (33 for an editor's pick), 0 for a
-- depth-2 entry, 70 per reply to the author of the parent and of its root.
WITH c AS (SELECT *, create_date - create_date % 86400 AS w FROM comments),
hop AS (
  SELECT r.w, 1 AS n, r.create_date AS rcd, p.user_id, p.depth, p.in_reply_to
  FROM c r JOIN c p ON p.comment_id = r.in_reply_to
  WHERE r.comment_type = 'userReply' AND p.depth IN (1, 2)),
credit AS (
  SELECT w, user_id, recommendations * CASE WHEN editors_selection THEN 33 ELSE 30 END AS points
  FROM c WHERE depth = 1
  UNION ALL SELECT w, user_id, 0 FROM c WHERE depth = 2
  UNION ALL SELECT w, user_id, 70 * n FROM hop
  UNION ALL SELECT h.w, g.user_id, 70 * h.n
            FROM hop h JOIN c g ON g.comment_id = h.in_reply_to
            WHERE h.depth = 2 AND g.depth = 1),
score AS (SELECT w, user_id, CAST(sum(points) AS BIGINT) AS points FROM credit GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w ORDER BY points DESC, user_id) AS pos FROM score)
SELECT make_timestamp(w * 1000000) AS window_start, CAST(pos AS BIGINT) AS pos, user_id,
       CAST(points AS DOUBLE) / 100 AS score
FROM ranked WHERE pos <= 10
