-- Where each delivered file has each required column.
SELECT file_name, text AS name, min(place) AS place
FROM delivered_fields
WHERE is_header AND text IN (
    'YEAR', 'MONTH', 'DAY', 'AIRLINE', 'ORIGIN_AIRPORT', 'DESTINATION_AIRPORT',
    'DEPARTURE_DELAY', 'ARRIVAL_DELAY', 'AIR_TIME', 'DISTANCE', 'CANCELLED', 'DIVERTED'
)
GROUP BY ALL
