-- The most rooms each hotel had taken for one night, counted night by night.
WITH s AS (
  SELECT DISTINCT id, hotel_id, greatest(coalesce(srch_rm_cnt, 1), 1) AS rooms,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS co
  FROM stays WHERE hotel_id IS NOT NULL
), n AS (
  SELECT hotel_id, rooms, CAST(unnest(generate_series(CAST(ci AS TIMESTAMP), CAST(co - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS night
  FROM s WHERE co > ci
), d AS (
  SELECT hotel_id, night, sum(rooms) AS rooms FROM n GROUP BY hotel_id, night
), p AS (
  SELECT *, max(rooms) OVER (PARTITION BY hotel_id) AS peak FROM d
)
SELECT hotel_id, CAST(peak AS BIGINT) AS peak_rooms, min(night) AS first_peak_night, count(*) AS peak_nights
FROM p WHERE rooms = peak GROUP BY hotel_id, peak
