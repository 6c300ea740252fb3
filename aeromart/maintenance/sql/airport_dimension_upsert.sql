WITH storable AS (
    SELECT * FROM (SELECT * FROM valid_changes UNION ALL BY NAME SELECT * FROM airports)
    WHERE greatest(abs(latitude), abs(longitude), 0) < 999.999999995
    QUALIFY iata_code = first(iata_code) OVER (
        PARTITION BY lower(strip_accents(iata_code)) ORDER BY changed_at NULLS FIRST, change_id
    )
), latest AS (
    SELECT iata_code, airport, city, state, country,
           latitude::VARCHAR::DECIMAL(11, 8) AS latitude, longitude::VARCHAR::DECIMAL(11, 8) AS longitude
    FROM storable
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT coalesce(
           k.airport_id,
           (SELECT count(*) FROM airports) + row_number() OVER (PARTITION BY k.airport_id ORDER BY l.iata_code)
       )::INT AS airport_id,
       l.*,
       CASE WHEN k.airport_id IS NULL THEN 'inserted'
            WHEN (l.airport, l.city, l.state, l.country, l.latitude, l.longitude)
                 IS DISTINCT FROM (k.airport, k.city, k.state, k.country, k.latitude, k.longitude) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM latest l LEFT JOIN airport_keys k ON k.iata_code = l.iata_code
