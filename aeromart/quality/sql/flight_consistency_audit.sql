WITH rules AS (
    SELECT unnest(['cancelled_but_flown', 'cancelled_and_diverted', 'flown_without_measures', 'not_positive',
                   'air_time_exceeds_trip', 'causes_differ']) AS rule_name
), broken AS (
    SELECT 'cancelled_but_flown' AS rule_name, line_no FROM flights WHERE cancelled = 1 AND air_time IS NOT NULL
    UNION ALL
    SELECT 'cancelled_and_diverted', line_no FROM flights WHERE cancelled = 1 AND diverted = 1
    UNION ALL
    SELECT 'flown_without_measures', line_no FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND departure_delay + arrival_delay + air_time IS NULL
    UNION ALL
    SELECT 'not_positive', line_no FROM flights WHERE air_time <= 0 OR distance <= 0
    UNION ALL
    SELECT 'air_time_exceeds_trip', line_no FROM flights
    WHERE trunc(air_time) > scheduled_time + trunc(arrival_delay) - trunc(departure_delay)
    UNION ALL
    SELECT 'causes_differ', line_no FROM flights
    WHERE air_system_delay + security_delay + airline_delay + late_aircraft_delay + weather_delay
          <> trunc(arrival_delay)
)
SELECT rule_name, count(line_no) AS violations, min(line_no) AS first_line_no
FROM rules LEFT JOIN broken USING (rule_name)
GROUP BY ALL
