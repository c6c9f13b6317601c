-- Mean temperature and check-in minus check-out trend of each distinct stay over seven nights, decimal(3,2).
WITH s AS (
  SELECT DISTINCT hotel_id, srch_ci, srch_co,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS co
  FROM stays
), r AS (
  SELECT wthr_date, avg_tmpr_c,
    CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS k,
    CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d
  FROM hotel_weather
), p AS (
  SELECT s.hotel_id, s.srch_ci, s.srch_co, s.ci, s.co, r.wthr_date, r.avg_tmpr_c, r.d
  FROM s JOIN r ON r.k = s.hotel_id AND r.d BETWEEN s.ci AND s.co
  WHERE s.hotel_id IS NOT NULL AND s.ci IS NOT NULL AND s.co IS NOT NULL
), a AS (
  SELECT hotel_id, srch_ci, srch_co, avg(avg_tmpr_c) AS mean_t,
    max(CASE WHEN d = ci THEN avg_tmpr_c END) AS cit,
    max(CASE WHEN d = co THEN avg_tmpr_c END) AS cot
  FROM p WHERE date_diff('day', ci, co) > 7 GROUP BY hotel_id, srch_ci, srch_co
), o AS (
  SELECT hotel_id, srch_ci, srch_co,
    TRY_CAST(CAST(mean_t AS VARCHAR) AS DECIMAL(3,2)) AS avg_temperature,
    TRY_CAST(CAST(cit - cot AS VARCHAR) AS DECIMAL(3,2)) AS weather_trend,
    cit AS check_in_temperature, cot AS check_out_temperature
  FROM a
)
SELECT * FROM o
WHERE avg_temperature IS NOT NULL AND check_in_temperature IS NOT NULL AND check_out_temperature IS NOT NULL
