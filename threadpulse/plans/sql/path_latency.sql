WITH l AS (
  SELECT run_id, query, stage, seen_ns // 1000000000 AS sec, seen_ns - ingest_ns AS lat
  FROM probe_records
  WHERE ingest_ns IS NOT NULL AND stage IN ('pre_window', 'output'))
SELECT run_id, query, make_timestamp(sec * 1000000) AS window_start,
       (coalesce(avg(lat) FILTER (WHERE stage = 'pre_window'), 0)
        + coalesce(avg(lat) FILTER (WHERE stage = 'output'), 0)) / 1000000 AS total_ms
FROM l GROUP BY run_id, query, sec
