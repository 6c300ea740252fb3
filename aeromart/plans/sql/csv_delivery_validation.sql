SELECT *, missing_columns + bad_dates + bad_numbers = 0 AS accepted
FROM (
    SELECT file_name, count(line_id) AS data_rows, (12 - coalesce(present, 0))::INT AS missing_columns,
           count(line_id) FILTER (try(make_date(year, month, day)) IS NULL OR year NOT BETWEEN 1 AND 9999) AS bad_dates,
           count(line_id) FILTER (malformed OR oversized) AS bad_numbers
    FROM (SELECT DISTINCT file_name FROM flight_lines)
    LEFT JOIN (SELECT file_name, count(*) AS present FROM required_headers GROUP BY 1) USING (file_name)
    LEFT JOIN delivered_flights USING (file_name)
    GROUP BY file_name, present
)
