-- Numeric keys whose readings carry two or more exact (id, name, address) identities.
WITH r AS (SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key, id, name, address FROM hotel_weather),
i AS (SELECT hotel_key, id, name, address, count(*) AS n FROM r WHERE hotel_key IS NOT NULL GROUP BY ALL)
SELECT hotel_key, count(*) AS identities, CAST(sum(n) AS BIGINT) AS readings, count(DISTINCT name) AS names
FROM i GROUP BY hotel_key HAVING count(*) >= 2
