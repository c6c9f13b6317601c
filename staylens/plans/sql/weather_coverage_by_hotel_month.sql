-- Share of days of each hotel-month with a usable reading.
WITH r AS (SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key, CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d, avg_tmpr_c FROM hotel_weather),
u AS (SELECT * FROM r WHERE hotel_key IS NOT NULL AND d IS NOT NULL AND avg_tmpr_c IS NOT NULL)
SELECT hotel_key, strftime(d, '%Y-%m') AS month, count(DISTINCT d) AS days_covered,
  CAST(day(last_day(min(d))) AS INTEGER) AS days_in_month,
  count(DISTINCT d) / day(last_day(min(d))) AS coverage
FROM u GROUP BY hotel_key, strftime(d, '%Y-%m')
