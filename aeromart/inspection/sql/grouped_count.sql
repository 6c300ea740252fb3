SELECT origin_name AS airport_name, count(*) AS count FROM loaded_flights GROUP BY origin_name
