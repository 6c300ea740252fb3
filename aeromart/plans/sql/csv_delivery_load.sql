WITH files AS (
    SELECT file_name, row_number() OVER (PARTITION BY list(line ORDER BY line_id) ORDER BY min(line_id)) > 1 AS resend
    FROM flight_lines
    GROUP BY file_name
), assessed AS (
    SELECT file_name, arrival_delay, coalesce(
        NOT malformed AND NOT oversized
        AND year BETWEEN 1 AND 9999 AND try(make_date(year, month, day)) IS NOT NULL
        AND departure_delay + arrival_delay + air_time + distance + cancelled + diverted IS NOT NULL
        AND airline IN (SELECT iata_code FROM airlines)
        AND origin_airport IN (SELECT iata_code FROM airports)
        AND destination_airport IN (SELECT iata_code FROM airports), false) AS loads
    FROM delivered_flights
    WHERE file_name IN (SELECT file_name FROM files WHERE NOT resend)
)
SELECT file_name, resend, count(*) FILTER (loads) AS loaded_rows, count(*) FILTER (NOT loads) AS quarantined_rows,
       coalesce(sum(trunc(arrival_delay)) FILTER (loads), 0)::BIGINT AS arrival_delay_sum
FROM files LEFT JOIN assessed USING (file_name)
GROUP BY ALL
