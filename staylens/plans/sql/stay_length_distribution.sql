-- Distinct stays per hotel, check-in month and nights bucket; reversed and invalid stays left out.
WITH s AS (SELECT DISTINCT ON (id) id, hotel_id, srch_ci, srch_co FROM stays),
p AS (
  SELECT hotel_id,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS co
  FROM s
), n AS (
  SELECT hotel_id, ci, date_diff('day', ci, co) AS nights FROM p
  WHERE hotel_id IS NOT NULL AND ci IS NOT NULL AND co IS NOT NULL AND co >= ci
)
SELECT hotel_id, strftime(ci, '%Y-%m') AS check_in_month,
  CASE WHEN nights <= 0 THEN '0' WHEN nights <= 1 THEN '1' WHEN nights <= 3 THEN '2-3'
       WHEN nights <= 7 THEN '4-7' WHEN nights <= 14 THEN '8-14' WHEN nights <= 30 THEN '15-30'
       ELSE '31+' END AS nights_bucket,
  count(*) AS stays
FROM n GROUP BY ALL
