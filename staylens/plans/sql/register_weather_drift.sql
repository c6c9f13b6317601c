-- Register hotels whose readings spell the name or address differently (trimmed, lower-cased).
WITH r AS (SELECT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key,
    lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS rn,
    lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS ra FROM hotel_weather),
h AS (SELECT id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS hn,
    lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS ha FROM hotels),
j AS (SELECT h.id, coalesce(rn <> hn, false) AS nd, coalesce(ra <> ha, false) AS ad FROM r JOIN h ON r.hotel_key = h.id)
SELECT id, count(*) AS readings, count(*) FILTER (WHERE nd) AS name_mismatches, count(*) FILTER (WHERE ad) AS address_mismatches
FROM j GROUP BY id HAVING count(*) FILTER (WHERE nd) > 0 OR count(*) FILTER (WHERE ad) > 0
