SELECT comment_id, ts,
       make_timestamp((create_date - create_date % 3600) * 1000000) AS hour_start,
       make_timestamp((create_date - create_date % 86400) * 1000000) AS day_start,
       make_timestamp((create_date - create_date % 604800) * 1000000) AS thursday_week_start,
       make_timestamp((create_date - (create_date - 345600) % 604800) * 1000000) AS monday_week_start,
       date_trunc('month', ts) AS month_start,
       make_timestamp((create_date - (create_date - 2332800) % 2592000) * 1000000) AS days30_start,
       CAST(hour(ts) - hour(ts) % 2 AS INTEGER) AS slot
FROM comments
