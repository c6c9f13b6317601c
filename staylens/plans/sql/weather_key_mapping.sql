-- Each distinct weather id text, its numeric key, row count, canonical flag and alias count.
WITH t AS (SELECT id, count(*) AS readings FROM hotel_weather GROUP BY id),
k AS (SELECT id, CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key, readings FROM t)
SELECT id, hotel_key, readings,
  coalesce(hotel_key >= 0 AND id = CAST(hotel_key AS VARCHAR), false) AS canonical,
  CASE WHEN hotel_key IS NOT NULL THEN count(*) OVER (PARTITION BY hotel_key) END AS aliases
FROM k
