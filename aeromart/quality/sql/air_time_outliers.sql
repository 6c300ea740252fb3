WITH centred AS (
    SELECT line_no, origin_airport, destination_airport, trunc(air_time)::INT AS minutes,
           quantile_disc(trunc(air_time)::INT, 0.5) OVER route AS route_median
    FROM loaded_flights
    WINDOW route AS (PARTITION BY origin_airport, destination_airport)
    QUALIFY count(*) OVER route >= 10
)
SELECT line_no, origin_airport, destination_airport, minutes AS air_time, route_median,
       quantile_disc(abs(minutes - route_median), 0.5) OVER route AS route_spread
FROM centred
WINDOW route AS (PARTITION BY origin_airport, destination_airport)
QUALIFY abs(minutes - route_median) > greatest(6 * route_spread, 15)
