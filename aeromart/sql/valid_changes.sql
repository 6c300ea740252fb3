-- The airport changes that fit the dimension, each once.
SELECT DISTINCT * FROM airport_changes
WHERE length(iata_code) <= 3 AND length(airport) <= 255
  AND coalesce(length(city), 0) <= 100 AND coalesce(length(state), 0) <= 2 AND coalesce(length(country), 0) <= 3
  AND coalesce(abs(latitude), 0) < 1000 AND coalesce(abs(longitude), 0) < 1000
