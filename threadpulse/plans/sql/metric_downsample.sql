WITH samples AS (
WITH p AS (
  SELECT file, line_no, string_split(line, ',') AS f FROM metric_lines),
s AS (
  SELECT file, line_no, split_part(file, '/', 1) AS run_id,
         regexp_replace(substr(file, strpos(file, '/') + 1), 'raw\.txt$', '') AS metric,
         CAST(f[1] AS DOUBLE) AS epoch_s, CAST(f[2] AS DOUBLE) AS raw_value
  FROM p
  WHERE len(f) = 2
    AND regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
SELECT s.file, s.line_no, s.run_id, s.metric, s.epoch_s,
       s.raw_value * coalesce(m.multiplier, 1.0) AS value
FROM s LEFT JOIN metric_specs m ON m.metric = s.metric
)
SELECT file, line_no, epoch_s, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no) - 1 AS i FROM samples)
WHERE i % 10 = 0
