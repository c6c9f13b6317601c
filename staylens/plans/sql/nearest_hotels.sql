-- The five nearest other hotels of every register hotel with a position.
WITH h AS (
  SELECT DISTINCT id, radians(latitude) AS lat, radians(longitude) AS lon
  FROM hotels WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), d AS (
  SELECT a.id AS hotel_id, b.id AS neighbour_id,
         2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) AS distance_km
  FROM h a JOIN h b ON a.id <> b.id
)
SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY distance_km, neighbour_id) AS INTEGER) AS rank, neighbour_id, distance_km
FROM d
QUALIFY rank <= 5
