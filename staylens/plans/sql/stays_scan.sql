-- Every raw stay row as stored.
SELECT * FROM stays
