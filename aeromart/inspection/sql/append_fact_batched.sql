SELECT (flight_id - 1) // 50000 + 1 AS batch, count(*) AS flights, sum(arrival_delay)::BIGINT AS arrival_delay_sum
FROM loaded_flights
GROUP BY 1
