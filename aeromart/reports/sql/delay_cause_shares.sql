SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY airline), 0) AS share
FROM (
    SELECT airline, cause, count(*) FILTER (given > 0) AS flights,
           coalesce(sum(given) FILTER (given > 0), 0)::BIGINT AS minutes
    FROM (
        SELECT airline, unnest(['air_system', 'security', 'airline', 'late_aircraft', 'weather']) AS cause,
               unnest([air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay]) AS given
        FROM loaded_flights
        WHERE arrival_delay >= 15
    )
    GROUP BY ALL
)
