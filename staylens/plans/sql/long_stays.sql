-- Stay rows longer than seven nights, dates read leniently.
WITH s AS (
  SELECT id, hotel_id, srch_ci, srch_co,
    CASE WHEN regexp_full_match(srch_ci, '\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*')
      THEN try(make_date(
        CAST(regexp_extract(srch_ci, '^\s*([0-9]{4})', 1) AS INTEGER),
        coalesce(CAST(nullif(regexp_extract(srch_ci, '^\s*[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1),
        coalesce(CAST(nullif(regexp_extract(srch_ci, '^\s*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), '') AS INTEGER), 1)))
    END AS d0,
    CASE WHEN regexp_full_match(srch_co, '\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*')
      THEN try(make_date(
        CAST(regexp_extract(srch_co, '^\s*([0-9]{4})', 1) AS INTEGER),
        coalesce(CAST(nullif(regexp_extract(srch_co, '^\s*[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1),
        coalesce(CAST(nullif(regexp_extract(srch_co, '^\s*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), '') AS INTEGER), 1)))
    END AS d1
  FROM stays
)
SELECT id, hotel_id, srch_ci, srch_co, CAST(date_diff('day', d0, d1) AS INTEGER) AS nights
FROM s WHERE date_diff('day', d0, d1) > 7
