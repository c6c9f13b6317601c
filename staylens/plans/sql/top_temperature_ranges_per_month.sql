-- The ten hotel identities with the widest range within each calendar month.
WITH r AS (
  SELECT id, name, address, avg_tmpr_c,
    CASE WHEN regexp_full_match(wthr_date, '\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*')
      THEN try(make_date(
        CAST(regexp_extract(wthr_date, '^\s*([0-9]{4})', 1) AS INTEGER),
        coalesce(CAST(nullif(regexp_extract(wthr_date, '^\s*[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1),
        coalesce(CAST(nullif(regexp_extract(wthr_date, '^\s*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), '') AS INTEGER), 1)))
    END AS d
  FROM hotel_weather
), g AS (
  SELECT id, name, address,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         abs(max(avg_tmpr_c) - min(avg_tmpr_c)) AS max_diff
  FROM r WHERE d IS NOT NULL GROUP BY id, name, address, year(d), month(d)
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
      ORDER BY max_diff DESC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST, address ASC NULLS LAST) AS INTEGER) AS rank
  FROM g
)
SELECT year, month, rank, id, name, address, max_diff FROM ranked WHERE rank <= 10
