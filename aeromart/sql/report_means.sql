-- The groups of the three standard reports. Integer arithmetic rounds their means half away from zero.
SELECT report, label, count(*) AS flights,
       (sign(sum(delay)) * ((abs(sum(delay)) * 20000 + count(*)) // (2 * count(*))))::DOUBLE / 10000 AS mean
FROM (
    SELECT 'airlines' AS report, airline_name AS label, arrival_delay AS delay FROM loaded_flights
    UNION ALL SELECT 'airports', origin_name, departure_delay FROM loaded_flights
    UNION ALL SELECT 'day_type', if(is_weekend, 'Weekend', 'Weekday'), arrival_delay FROM loaded_flights
)
GROUP BY report, label
