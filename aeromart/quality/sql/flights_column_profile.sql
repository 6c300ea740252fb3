WITH names AS (
    SELECT unnest(['year', 'month', 'day', 'airline', 'origin_airport', 'destination_airport', 'departure_delay',
                   'arrival_delay', 'air_time', 'distance', 'cancelled', 'diverted']) AS column_name
), cells AS (
    (UNPIVOT (SELECT airline, origin_airport, destination_airport FROM flights)
     ON COLUMNS(*) INTO NAME column_name VALUE text)
    UNION ALL BY NAME
    (UNPIVOT (SELECT year, month, day, departure_delay, arrival_delay, air_time, distance, cancelled, diverted
              FROM flights)
     ON COLUMNS(*) INTO NAME column_name VALUE number)
), counts AS (
    SELECT column_name, text, number, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name, ((SELECT count(*) FROM flights) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(n) AS distinct_count, coalesce(max(n), 0) AS top_count, min(number) AS min_value, max(number) AS max_value
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
