-- Every name of a hotel with the days it was valid, from the names its readings carry.
WITH r AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
    CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS k,
    CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d
  FROM hotel_weather
), n AS (
  SELECT k, d, min(name) AS name FROM r WHERE k IS NOT NULL AND d IS NOT NULL AND name <> '' GROUP BY k, d
), c AS (
  SELECT *, lag(name) OVER (PARTITION BY k ORDER BY d) AS before FROM n
)
SELECT k AS hotel_key, CAST(row_number() OVER w AS INTEGER) AS version, name, d AS valid_from, lead(d) OVER w - 1 AS valid_to
FROM c WHERE before IS DISTINCT FROM name
WINDOW w AS (PARTITION BY k ORDER BY d)
