-- The monthly extremes mart read back through its name: one row per identity and month.
-- with dates read leniently (white space around, one- or two-digit month and day,
-- anything after a space or T ignored, bare year or year-month = first day).
WITH r AS (
  SELECT id, name, address, avg_tmpr_c,
    CASE WHEN regexp_full_match(wthr_date, '\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*')
      THEN try(make_date(
        CAST(regexp_extract(wthr_date, '^\s*([0-9]{4})', 1) AS INTEGER),
        coalesce(CAST(nullif(regexp_extract(wthr_date, '^\s*[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1),
        coalesce(CAST(nullif(regexp_extract(wthr_date, '^\s*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), '') AS INTEGER), 1)))
    END AS d
  FROM hotel_weather
)
SELECT id, name, address,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       max(avg_tmpr_c) AS max_temp, min(avg_tmpr_c) AS min_temp
FROM r
GROUP BY id, name, address, year(d), month(d)
