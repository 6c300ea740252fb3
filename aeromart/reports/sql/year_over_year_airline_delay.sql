WITH earlier AS (
    SELECT airline, month(flight_date)::INT AS month, count(*) AS n, avg(arrival_delay) AS delay
    FROM resolved_legacy
    WHERE airline IS NOT NULL AND flight_date IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY ALL
), later AS (
    SELECT airline, month, count(*) AS n, avg(arrival_delay) AS delay FROM loaded_flights GROUP BY ALL
)
SELECT airline, month, coalesce(e.n, 0) AS prior_flights, coalesce(l.n, 0) AS current_flights,
       e.delay AS prior_delay, l.delay AS current_delay, l.delay - e.delay AS delay_change
FROM earlier e FULL JOIN later l USING (airline, month)
