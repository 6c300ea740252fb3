-- Every field of every delivered line, without its quotes.
SELECT line_id, file_name, is_header, place,
       if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text
FROM (
    SELECT line_id, file_name, is_header, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
        FROM flight_lines
    )
    WHERE line <> ''
)
