-- Every raw weather reading as stored.
SELECT * FROM hotel_weather
