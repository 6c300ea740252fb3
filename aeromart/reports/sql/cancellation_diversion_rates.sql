SELECT year, month, airline, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'B') AS weather_cancellations,
       count(*) FILTER (diverted = 1) AS diversions,
       cancellations / count(*) AS cancellation_rate, diversions / count(*) AS diversion_rate
FROM flights
WHERE airline IN (SELECT iata_code FROM airlines)
GROUP BY year, month, airline
