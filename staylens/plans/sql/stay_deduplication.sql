-- The distinct rows of stays (rows sharing an id are identical).
SELECT DISTINCT * FROM stays
