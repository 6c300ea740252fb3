SELECT iata_code,
       (SELECT count(*) FROM loaded_flights WHERE origin_airport = iata_code) AS departures,
       (SELECT count(*) FROM loaded_flights WHERE destination_airport = iata_code) AS arrivals,
       (SELECT count(DISTINCT destination_airport) FROM loaded_flights WHERE origin_airport = iata_code)
           AS destinations,
       (SELECT avg(departure_delay) FROM loaded_flights WHERE origin_airport = iata_code) AS average_departure_delay,
       (SELECT avg(arrival_delay) FROM loaded_flights WHERE destination_airport = iata_code) AS average_arrival_delay,
       (SELECT airline FROM loaded_flights WHERE origin_airport = iata_code
        GROUP BY airline ORDER BY count(*) DESC, airline LIMIT 1) AS top_airline
FROM airports
