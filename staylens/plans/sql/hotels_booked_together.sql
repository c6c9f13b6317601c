-- The ten hotels that share the largest part of their users with each hotel.
WITH u AS (
  SELECT DISTINCT hotel_id, user_id FROM stays WHERE hotel_id IS NOT NULL AND user_id IS NOT NULL
), n AS (
  SELECT hotel_id, count(*) AS users FROM u GROUP BY hotel_id
), c AS (
  SELECT a.hotel_id, b.hotel_id AS other_hotel_id, count(*) AS common_users
  FROM u a JOIN u b ON a.user_id = b.user_id AND a.hotel_id <> b.hotel_id
  GROUP BY a.hotel_id, b.hotel_id
), s AS (
  SELECT c.*, c.common_users / (x.users + y.users - c.common_users) AS similarity
  FROM c JOIN n x ON x.hotel_id = c.hotel_id JOIN n y ON y.hotel_id = c.other_hotel_id
)
SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY similarity DESC, other_hotel_id) AS INTEGER) AS rank,
       other_hotel_id, common_users, similarity
FROM s
QUALIFY rank <= 10
