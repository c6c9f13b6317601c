-- The ten busiest hotels of each month with their usable-reading extremes in that month.
WITH s AS (
  SELECT hotel_id, user_id, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS d0, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS d1 FROM stays
), m AS (
  SELECT hotel_id, user_id, strftime(unnest(generate_series(CAST(date_trunc('month', d0) AS TIMESTAMP), CAST(date_trunc('month', d1) AS TIMESTAMP), INTERVAL 1 MONTH)), '%Y-%m') AS month_visited
  FROM s WHERE d0 IS NOT NULL AND d1 IS NOT NULL AND date_trunc('month', d0) <= date_trunc('month', d1)
), c AS (
  SELECT hotel_id, month_visited, count(*) AS visit_count FROM m GROUP BY hotel_id, month_visited
), b AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_visited ORDER BY visit_count DESC, hotel_id ASC NULLS LAST) AS INTEGER) AS rank FROM c
), r AS (
  SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key, CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d, avg_tmpr_c FROM hotel_weather
), p AS (
  SELECT hotel_key, strftime(d, '%Y-%m') AS month, max(avg_tmpr_c) AS max_temp, min(avg_tmpr_c) AS min_temp
  FROM r WHERE hotel_key IS NOT NULL AND d IS NOT NULL AND avg_tmpr_c IS NOT NULL GROUP BY ALL
)
SELECT b.hotel_id, b.month_visited, b.visit_count, b.rank, p.max_temp, p.min_temp
FROM b LEFT JOIN p ON p.hotel_key = b.hotel_id AND p.month = b.month_visited
WHERE b.rank <= 10 ORDER BY b.month_visited, b.rank
