-- Row counts of the five tables left by a full report run.
SELECT 'stays' AS table_name, count(*) AS row_count FROM stays
UNION ALL SELECT 'hotel_weather', count(*) FROM hotel_weather
UNION ALL SELECT 'hotel_weather_temp', count(*) FROM (
-- with dates read leniently (white space around, one- or two-digit month and day,
-- anything after a space or T ignored, bare year or year-month = first day).
WITH r AS (
  SELECT id, name, address, avg_tmpr_c,
    CASE WHEN regexp_full_match(wthr_date, '\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*')
      THEN try(make_date(
        CAST(regexp_extract(wthr_date, '^\s*([0-9]{4})', 1) AS INTEGER),
        coalesce(CAST(nullif(regexp_extract(wthr_date, '^\s*[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1),
        coalesce(CAST(nullif(regexp_extract(wthr_date, '^\s*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), '') AS INTEGER), 1)))
    END AS d
  FROM hotel_weather
)
SELECT id, name, address,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       max(avg_tmpr_c) AS max_temp, min(avg_tmpr_c) AS min_temp
FROM r
GROUP BY id, name, address, year(d), month(d)
)
UNION ALL SELECT 'hotel_months_count', count(*) FROM (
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
)
SELECT hotel_id, month_visited, visit_count,
  CAST(row_number() OVER (PARTITION BY month_visited ORDER BY visit_count DESC, hotel_id ASC NULLS LAST) AS INTEGER) AS rank
FROM c
)
UNION ALL SELECT 'hotel_weather_and_trend', count(*) FROM (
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
)
