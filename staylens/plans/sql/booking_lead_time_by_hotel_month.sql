-- Days from booking to check-in per hotel and check-in month over distinct stay ids;
-- check-ins before the booking day are counted apart and left out of the figures.
WITH s AS (SELECT DISTINCT ON (id) id, hotel_id, date_time, srch_ci FROM stays),
p AS (
  SELECT hotel_id,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND try_strptime(date_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS booked
  FROM s
), l AS (
  SELECT hotel_id, strftime(ci, '%Y-%m') AS check_in_month, CAST(date_diff('day', booked, ci) AS INTEGER) AS lead
  FROM p WHERE hotel_id IS NOT NULL AND ci IS NOT NULL AND booked IS NOT NULL
)
SELECT hotel_id, check_in_month,
  count(*) FILTER (WHERE lead >= 0) AS stays,
  avg(lead) FILTER (WHERE lead >= 0) AS mean_lead_days,
  max(lead) FILTER (WHERE lead >= 0) AS max_lead_days,
  count(*) FILTER (WHERE lead < 0) AS early_check_ins
FROM l GROUP BY hotel_id, check_in_month
