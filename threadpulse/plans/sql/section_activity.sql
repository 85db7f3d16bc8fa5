SELECT make_timestamp((create_date - create_date % 86400) * 1000000) AS window_start, section_name,
       count(*) AS n_comments
FROM comments GROUP BY 1, 2
