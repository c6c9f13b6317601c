-- Month lists as produced by the SQL month function: ascending yyyy-MM labels from check-in month to check-out month for every stay row;
-- blank or invalid dates and reversal across months give an empty list.
WITH s AS (
  SELECT id, hotel_id, srch_ci, srch_co,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS d0,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS d1
  FROM stays
)
SELECT id,
  CASE WHEN d0 IS NULL OR d1 IS NULL THEN CAST([] AS VARCHAR[])
       WHEN date_trunc('month', d0) <= date_trunc('month', d1)
         THEN list_transform(generate_series(CAST(date_trunc('month', d0) AS TIMESTAMP), CAST(date_trunc('month', d1) AS TIMESTAMP), INTERVAL 1 MONTH), lambda x: strftime(x, '%Y-%m'))
       ELSE CAST([] AS VARCHAR[]) END AS months
FROM s
