WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS flight_date FROM date_keys
), uncovered AS (
    SELECT flight_date, flight_date - (row_number() OVER (ORDER BY flight_date))::INT AS run
    FROM days ANTI JOIN loaded_flights USING (flight_date)
)
SELECT min(flight_date) AS gap_start, max(flight_date) AS gap_end,
       count(DISTINCT flight_date)::INT AS days, count(line_no) AS raw_rows
FROM uncovered LEFT JOIN dated_flights USING (flight_date)
GROUP BY run
