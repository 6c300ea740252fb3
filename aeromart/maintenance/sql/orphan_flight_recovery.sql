SELECT year, month, count(*) AS raw_rows, count(*) FILTER (usable AND listed) AS loaded_before,
       count(*) FILTER (usable AND mended) AS loaded_after,
       avg(trunc(arrival_delay)) FILTER (usable AND mended) AS average_arrival_delay
FROM (
    SELECT f.*, measured AND complete AND airline_id IS NOT NULL AS usable,
           coalesce(o.iata_code, origin_airport) IN (SELECT iata_code FROM airports)
           AND coalesce(d.iata_code, destination_airport) IN (SELECT iata_code FROM airports) AS mended
    FROM keyed_flights f
    LEFT JOIN airport_votes o ON o.numeric_code = origin_airport
    LEFT JOIN airport_votes d ON d.numeric_code = destination_airport
)
GROUP BY ALL
