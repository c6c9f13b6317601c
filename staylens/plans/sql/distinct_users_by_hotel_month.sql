-- Distinct non-NULL users per hotel and month, a stay counting in every month it touches.
WITH s AS (
  SELECT hotel_id, user_id, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS d0, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS d1 FROM stays
), m AS (
  SELECT hotel_id, user_id, strftime(unnest(generate_series(CAST(date_trunc('month', d0) AS TIMESTAMP), CAST(date_trunc('month', d1) AS TIMESTAMP), INTERVAL 1 MONTH)), '%Y-%m') AS month_visited
  FROM s WHERE d0 IS NOT NULL AND d1 IS NOT NULL AND date_trunc('month', d0) <= date_trunc('month', d1)
)
SELECT hotel_id, month_visited, count(DISTINCT user_id) AS distinct_users FROM m GROUP BY hotel_id, month_visited
