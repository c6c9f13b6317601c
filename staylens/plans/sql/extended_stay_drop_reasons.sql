-- Outcome of every qualifying long stay in the extended-stay weather mart.
WITH s AS (
  SELECT DISTINCT hotel_id, srch_ci, srch_co, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS ci, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS co FROM stays
), q AS (
  SELECT * FROM s WHERE hotel_id IS NOT NULL AND ci IS NOT NULL AND co IS NOT NULL AND date_diff('day', ci, co) > 7
), r AS (
  SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS k, CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d, avg_tmpr_c AS t FROM hotel_weather
), a AS (
  SELECT q.hotel_id, q.srch_ci, q.srch_co, count(r.k) AS n, avg(r.t) AS mean_t,
    max(CASE WHEN r.d = q.ci THEN r.t END) AS cit, max(CASE WHEN r.d = q.co THEN r.t END) AS cot
  FROM q LEFT JOIN r ON r.k = q.hotel_id AND r.d BETWEEN q.ci AND q.co
  GROUP BY q.hotel_id, q.srch_ci, q.srch_co
)
SELECT hotel_id, srch_ci, srch_co,
  CASE WHEN n = 0 THEN 'no_readings' WHEN cit IS NULL THEN 'no_check_in_reading'
       WHEN cot IS NULL THEN 'no_check_out_reading'
       WHEN TRY_CAST(CAST(mean_t AS VARCHAR) AS DECIMAL(3,2)) IS NULL THEN 'mean_out_of_range'
       ELSE 'kept' END AS outcome
FROM a
