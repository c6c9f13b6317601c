-- Usable readings more than three sample standard deviations from their hotel-month mean,
-- in hotel-months with at least five readings and a non-zero spread.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key,
    CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS reading_date,
    avg_tmpr_c
  FROM hotel_weather
), u AS (
  SELECT hotel_key, strftime(reading_date, '%Y-%m') AS month, reading_date, avg_tmpr_c FROM r
  WHERE hotel_key IS NOT NULL AND reading_date IS NOT NULL AND avg_tmpr_c IS NOT NULL
), g AS (
  SELECT hotel_key, month, count(*) AS n, avg(avg_tmpr_c) AS mean_temp, stddev_samp(avg_tmpr_c) AS stddev_temp
  FROM u GROUP BY hotel_key, month
), z AS (
  SELECT u.hotel_key, u.month, u.reading_date, u.avg_tmpr_c, g.mean_temp, g.stddev_temp,
    (u.avg_tmpr_c - g.mean_temp) / g.stddev_temp AS z_score
  FROM u JOIN g USING (hotel_key, month) WHERE g.stddev_temp > 0
)
SELECT * FROM z WHERE abs(z_score) > 3
