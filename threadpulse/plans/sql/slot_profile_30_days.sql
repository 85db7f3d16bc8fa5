SELECT make_timestamp((create_date - (create_date - 2332800) % 2592000) * 1000000) AS window_start,
       CAST(hour(ts) - hour(ts) % 2 AS INTEGER) AS slot, count(*) AS n_comments
FROM comments WHERE comment_type = 'comment' GROUP BY 1, 2
