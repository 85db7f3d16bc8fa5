WITH c AS (
  SELECT make_timestamp((create_date - (create_date - 0) % 86400) * 1000000) AS window_start,
         article_id, count(*) AS n_comments
  FROM comments GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_comments DESC, article_id) AS pos FROM c)
SELECT window_start, CAST(pos AS BIGINT) AS pos, article_id, n_comments FROM r WHERE pos <= 3
