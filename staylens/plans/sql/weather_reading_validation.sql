-- Every reading row with its numeric key, strict date and first problem.
WITH r AS (SELECT id, wthr_date, avg_tmpr_c, CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key, CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS reading_date FROM hotel_weather)
SELECT id, wthr_date, avg_tmpr_c, hotel_key, reading_date,
  CASE WHEN hotel_key IS NULL THEN 'bad_key' WHEN reading_date IS NULL THEN 'bad_date'
       WHEN avg_tmpr_c IS NULL THEN 'missing_temperature' END AS problem
FROM r
