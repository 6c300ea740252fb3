-- The lines that load once each line's latest correction has been applied.
WITH winners AS (
    SELECT * FROM flight_corrections
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY received_at DESC, correction_id DESC) = 1
), lines AS (
    SELECT *, false AS corrected FROM flights ANTI JOIN winners USING (line_no)
    UNION ALL BY NAME
    SELECT *, true AS corrected FROM winners WHERE change_kind <> 'delete'
)
SELECT * REPLACE (trunc(departure_delay)::INT AS departure_delay, trunc(arrival_delay)::INT AS arrival_delay),
       try(make_date(year, month, day)) AS flight_date
FROM lines
WHERE year BETWEEN 1 AND 9999 AND flight_date IS NOT NULL
  AND departure_delay + arrival_delay + air_time + distance + cancelled + diverted IS NOT NULL
  AND airline IN (SELECT iata_code FROM airlines)
  AND origin_airport IN (SELECT iata_code FROM airports)
  AND destination_airport IN (SELECT iata_code FROM airports)
