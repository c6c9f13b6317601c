-- Check-ins at each temperature against the usual number of each hotel, by country.
WITH r AS (
  SELECT avg_tmpr_c,
    CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS BIGINT) END AS k,
    CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) END AS d
  FROM hotel_weather
), days AS (
  SELECT k, d, max(avg_tmpr_c) AS t FROM r WHERE k IS NOT NULL AND d IS NOT NULL AND isfinite(avg_tmpr_c) GROUP BY k, d
), c AS (
  SELECT k, d, t, count(DISTINCT s.id) AS checkins
  FROM days LEFT JOIN stays s ON s.hotel_id = k AND s.srch_ci = strftime(d, '%Y-%m-%d')
  GROUP BY k, d, t
), e AS (
  SELECT *, avg(checkins) OVER (PARTITION BY k) AS usual FROM c
)
SELECT h.country, CAST(floor(t / 5) * 5 AS INTEGER) AS band_from, count(*) AS hotel_days, CAST(sum(checkins) AS BIGINT) AS checkins,
       sum(usual) AS expected_checkins, CASE WHEN sum(usual) > 0 THEN sum(checkins) / sum(usual) END AS demand_index
FROM e LEFT JOIN hotels h ON h.id = k
GROUP BY h.country, band_from
