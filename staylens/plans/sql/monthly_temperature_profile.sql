-- Usable reading count, mean, lowest and highest per numeric key and month.
WITH r AS (SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key, CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d, avg_tmpr_c FROM hotel_weather)
SELECT hotel_key, strftime(d, '%Y-%m') AS month, count(*) AS readings, avg(avg_tmpr_c) AS mean_temp,
  min(avg_tmpr_c) AS min_temp, max(avg_tmpr_c) AS max_temp
FROM r WHERE hotel_key IS NOT NULL AND d IS NOT NULL AND avg_tmpr_c IS NOT NULL
GROUP BY hotel_key, strftime(d, '%Y-%m')
