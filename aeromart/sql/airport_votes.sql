-- Each five-digit airport number with the listed code that its flight numbers vote for.
WITH mentions AS (
    SELECT airline, flight_number, 'origin' AS role, origin_airport AS code FROM flights
    UNION ALL SELECT airline, flight_number, 'destination', destination_airport FROM flights
), numbers AS (
    SELECT * FROM mentions WHERE regexp_full_match(code, '[0-9]{5}')
), tallies AS (
    SELECT n.code, l.code AS candidate, count(*) AS votes
    FROM numbers n
    JOIN (SELECT DISTINCT * FROM mentions WHERE code IN (SELECT iata_code FROM airports)) l
        USING (airline, flight_number, role)
    GROUP BY ALL
), standings AS (
    SELECT code, arg_max(candidate, votes) AS leader, list(votes ORDER BY votes DESC) AS totals FROM tallies GROUP BY 1
)
SELECT code AS numeric_code, if(totals[1] > coalesce(totals[2], 0), leader, NULL) AS iata_code, occurrences,
       coalesce(totals[1], 0) AS votes, coalesce(totals[2], 0) AS runner_up_votes
FROM (SELECT code, count(*) AS occurrences FROM numbers GROUP BY 1) LEFT JOIN standings USING (code)
