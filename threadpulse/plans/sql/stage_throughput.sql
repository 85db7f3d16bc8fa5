SELECT run_id, query, stage,
       make_timestamp((seen_ns // 1000000000) * 1000000) AS window_start, count(*) AS records
FROM probe_records GROUP BY 1, 2, 3, 4
