SELECT count(*) AS rows_before, count(*) FILTER (complete AND listed) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM keyed_flights
WHERE measured
