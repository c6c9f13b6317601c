-- The ten busiest hotels of every month, ordered by month then rank.
WITH s AS (
  SELECT hotel_id,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS d0,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS d1
  FROM stays
), m AS (
  SELECT hotel_id, strftime(unnest(generate_series(CAST(date_trunc('month', d0) AS TIMESTAMP), CAST(date_trunc('month', d1) AS TIMESTAMP), INTERVAL 1 MONTH)), '%Y-%m') AS month_visited
  FROM s WHERE d0 IS NOT NULL AND d1 IS NOT NULL AND date_trunc('month', d0) <= date_trunc('month', d1)
), c AS (
  SELECT hotel_id, month_visited, count(*) AS visit_count FROM m GROUP BY hotel_id, month_visited
), r AS (
  SELECT hotel_id, month_visited, visit_count,
    CAST(row_number() OVER (PARTITION BY month_visited ORDER BY visit_count DESC, hotel_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT * FROM r WHERE rank <= 10 ORDER BY month_visited, rank
