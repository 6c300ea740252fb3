SELECT t.date AS flight_date, t.time_id, count(flight_id) AS flights,
       min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id,
       sum(arrival_delay)::BIGINT AS arrival_delay_sum
FROM date_keys t LEFT JOIN loaded_flights f USING (time_id)
GROUP BY t.date, t.time_id
