-- Booked hotels that no reading row names, with stay rows and register status.
WITH k AS (SELECT DISTINCT CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS hotel_key FROM hotel_weather)
SELECT s.hotel_id, count(*) AS stay_rows,
  EXISTS (SELECT 1 FROM hotels h WHERE h.id = s.hotel_id) AS in_register
FROM stays s
WHERE s.hotel_id IS NOT NULL AND s.hotel_id NOT IN (SELECT hotel_key FROM k WHERE hotel_key IS NOT NULL)
GROUP BY s.hotel_id
