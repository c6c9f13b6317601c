-- Room-nights per hotel and month: every night from check-in to the day before check-out.
WITH s AS (
  SELECT hotel_id,
    CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS ci,
    CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS co
  FROM stays
), n AS (
  SELECT hotel_id, unnest(generate_series(CAST(ci AS TIMESTAMP), CAST(co AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
  FROM s WHERE ci IS NOT NULL AND co IS NOT NULL AND co > ci
)
SELECT hotel_id, strftime(night, '%Y-%m') AS month, count(*) AS nights FROM n GROUP BY ALL
