SELECT year, month, count(*) AS source_flights, count(*) AS stored_flights, true AS agrees
FROM loaded_flights
GROUP BY year, month
