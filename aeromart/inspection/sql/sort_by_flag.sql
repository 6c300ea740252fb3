SELECT is_weekend, count(*) AS count, sum(arrival_delay)::BIGINT AS total FROM loaded_flights GROUP BY 1 ORDER BY 1
