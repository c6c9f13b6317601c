-- Every distinct stay id with parsed dates, nights and its first problem.
WITH s AS (SELECT DISTINCT ON (id) id, hotel_id, srch_ci, srch_co FROM stays),
p AS (SELECT id, hotel_id, srch_ci, srch_co, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS check_in, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS check_out FROM s)
SELECT id, hotel_id, check_in, check_out, CAST(date_diff('day', check_in, check_out) AS INTEGER) AS nights,
  CASE WHEN hotel_id IS NULL THEN 'missing_hotel'
       WHEN (srch_ci IS NULL OR regexp_full_match(srch_ci, '\s*')) OR (srch_co IS NULL OR regexp_full_match(srch_co, '\s*')) THEN 'blank_date'
       WHEN check_in IS NULL OR check_out IS NULL THEN 'invalid_date'
       WHEN check_out < check_in THEN 'reversed' END AS problem
FROM p
