WITH fates AS (
    SELECT CASE WHEN NOT measured THEN 'missing_measure'
                WHEN airline_id IS NULL THEN 'unknown_airline'
                WHEN origin_airport_id IS NULL THEN 'unknown_origin'
                WHEN destination_airport_id IS NULL THEN 'unknown_destination'
                WHEN NOT complete THEN 'missing_value'
                ELSE 'loaded' END AS fate
    FROM keyed_flights
), outcomes (outcome, stage) AS (
    VALUES ('missing_measure', 'first_filter'), ('unknown_airline', 'second_filter'),
           ('unknown_origin', 'second_filter'), ('unknown_destination', 'second_filter'),
           ('missing_value', 'second_filter'), ('loaded', 'kept')
)
SELECT outcome, stage, count(fate) AS row_count FROM outcomes LEFT JOIN fates ON fate = outcome GROUP BY ALL
