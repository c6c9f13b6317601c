-- Per hotel key: first and last usable reading day, distinct days covered, missing days in between,
-- the longest run of missing days and the number of such runs.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key,
    CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d,
    avg_tmpr_c
  FROM hotel_weather
), days AS (
  SELECT DISTINCT hotel_key, d FROM r WHERE hotel_key IS NOT NULL AND d IS NOT NULL AND avg_tmpr_c IS NOT NULL
), steps AS (
  SELECT hotel_key, d, date_diff('day', lag(d) OVER (PARTITION BY hotel_key ORDER BY d), d) - 1 AS missing_before FROM days
)
SELECT hotel_key, min(d) AS first_day, max(d) AS last_day, count(*) AS days_covered,
  CAST(coalesce(sum(missing_before), 0) AS BIGINT) AS missing_days,
  CAST(coalesce(max(missing_before), 0) AS INTEGER) AS longest_gap_days,
  count(*) FILTER (WHERE missing_before > 0) AS gaps
FROM steps GROUP BY hotel_key
