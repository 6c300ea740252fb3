WITH points AS (
    SELECT iata_code, cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
    FROM airports
), measured_flights AS (
    SELECT origin_airport, destination_airport, distance,
           2 * 3958.8 * atan2(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2),
                              sqrt((a.x + b.x) ** 2 + (a.y + b.y) ** 2 + (a.z + b.z) ** 2)) AS miles
    FROM loaded_flights
    JOIN points a ON a.iata_code = origin_airport
    JOIN points b ON b.iata_code = destination_airport
)
SELECT origin_airport, destination_airport, count(*) AS flights, miles AS great_circle_miles,
       if(miles IS NULL, NULL, count(*) FILTER (abs(distance - miles) > greatest(5, miles / 20))) AS off_flights
FROM measured_flights
GROUP BY origin_airport, destination_airport, miles
