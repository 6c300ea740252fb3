-- The delivered data lines, typed. A line is oversized if its whole minutes overflow 32 bits.
WITH cells AS (
    SELECT line_id, name, text,
           name IN ('AIRLINE', 'ORIGIN_AIRPORT', 'DESTINATION_AIRPORT') AS is_code,
           name IN ('DEPARTURE_DELAY', 'ARRIVAL_DELAY', 'AIR_TIME') AS is_minutes,
           try_cast(regexp_extract(text, '^ *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *$') AS DOUBLE) AS n,
           CASE WHEN is_minutes THEN if(isfinite(n), n, NULL)
                WHEN name IN ('CANCELLED', 'DIVERTED') THEN try_cast(trunc(n) AS TINYINT)
                ELSE try_cast(trunc(n) AS INT) END AS number
    FROM delivered_fields JOIN required_headers USING (file_name, place)
    -- The spellings of a missing value.
    WHERE text NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    )
)
SELECT file_name, line_id,
       max(number) FILTER (name = 'YEAR')::INT AS year,
       max(number) FILTER (name = 'MONTH')::INT AS month,
       max(number) FILTER (name = 'DAY')::INT AS day,
       max(text) FILTER (name = 'AIRLINE') AS airline,
       max(text) FILTER (name = 'ORIGIN_AIRPORT') AS origin_airport,
       max(text) FILTER (name = 'DESTINATION_AIRPORT') AS destination_airport,
       max(number) FILTER (name = 'DEPARTURE_DELAY') AS departure_delay,
       max(number) FILTER (name = 'ARRIVAL_DELAY') AS arrival_delay,
       max(number) FILTER (name = 'AIR_TIME') AS air_time,
       max(number) FILTER (name = 'DISTANCE')::INT AS distance,
       max(number) FILTER (name = 'CANCELLED')::TINYINT AS cancelled,
       max(number) FILTER (name = 'DIVERTED')::TINYINT AS diverted,
       count(*) FILTER (NOT is_code AND number IS NULL) > 0 AS malformed,
       count(number) FILTER (is_minutes AND try_cast(trunc(number) AS INT) IS NULL) > 0 AS oversized
FROM (SELECT DISTINCT file_name, line_id FROM delivered_fields WHERE NOT is_header) LEFT JOIN cells USING (line_id)
GROUP BY file_name, line_id
