SELECT comment_id, user_id, create_date,
       CASE WHEN editors_selection THEN CAST(recommendations AS DOUBLE) * CAST(1.1 AS DOUBLE)
            ELSE CAST(recommendations AS DOUBLE) END AS likes
FROM comments WHERE depth = 1
