-- Row counts of the ingested tables: every source row, repeats included.
SELECT 'stays' AS table_name, count(*) AS row_count FROM stays
UNION ALL SELECT 'hotel_weather', count(*) FROM hotel_weather
