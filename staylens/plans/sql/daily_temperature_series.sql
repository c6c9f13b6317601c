-- One temperature per hotel and day, days without a reading on the line between their neighbours.
WITH r AS (
  SELECT avg_tmpr_c,
    CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS k,
    CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d
  FROM hotel_weather
), known AS (
  SELECT k, d, max(avg_tmpr_c) AS t FROM r WHERE k IS NOT NULL AND d IS NOT NULL AND avg_tmpr_c IS NOT NULL GROUP BY k, d
), days AS (
  SELECT k, CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM known GROUP BY k
), a AS (
  SELECT days.k, day, b.d AS d0, b.t AS t0, c.d AS d1, c.t AS t1
  FROM days
  ASOF JOIN known b ON b.k = days.k AND b.d <= day
  ASOF JOIN known c ON c.k = days.k AND c.d >= day
)
SELECT k AS hotel_key, day,
       CASE WHEN d0 = d1 THEN t0 ELSE t0 + (t1 - t0) * (day - d0) / (d1 - d0) END AS temperature,
       CAST(CASE WHEN d0 = d1 THEN 0 ELSE d1 - d0 - 1 END AS INTEGER) AS gap_days
FROM a
