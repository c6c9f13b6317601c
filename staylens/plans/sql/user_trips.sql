-- Each user's adjoining and overlapping stays joined into trips.
WITH s AS (
  SELECT DISTINCT id, user_id, hotel_id,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS co
  FROM stays WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL
), r AS (
  SELECT *, max(co) OVER (PARTITION BY user_id ORDER BY ci, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM s WHERE co > ci
), t AS (
  SELECT *, sum(CASE WHEN ci <= reached THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ci, id) AS trip FROM r
)
SELECT user_id, CAST(trip AS INTEGER) AS trip, min(ci) AS trip_start, max(co) AS trip_end, count(*) AS stays, count(DISTINCT hotel_id) AS hotels
FROM t GROUP BY user_id, trip
