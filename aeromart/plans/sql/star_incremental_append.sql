WITH dates AS (
    SELECT date AS flight_date, (row_number() OVER (ORDER BY month <= 6, date))::INT AS time_id,
           if(month > 6, 1, 2) AS batch
    FROM date_keys
), facts AS (
    SELECT flight_date, row_number() OVER (ORDER BY month <= 6, line_no) AS id FROM loaded_flights
)
SELECT flight_date, time_id, batch, count(id) AS flights, min(id) AS first_flight_id, max(id) AS last_flight_id
FROM dates LEFT JOIN facts USING (flight_date)
GROUP BY ALL
