-- The dates of the raw flights, keyed in date order.
SELECT (row_number() OVER (ORDER BY date))::INT AS time_id, date,
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       (isodow(date) - 1)::INT AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM (SELECT DISTINCT flight_date AS date FROM dated_flights)
