WITH counted AS (
    SELECT file_name, unnest(['airline', 'arrival_delay']) AS profile, unnest([airline, NULL]) AS code,
           unnest([NULL, if(arrival_delay BETWEEN -60 AND 180, least(floor(arrival_delay / 2), 89), NULL)]) AS bin
    FROM (SELECT file_name, airline, arrival_delay FROM delivered_flights
          UNION ALL SELECT NULL, airline, arrival_delay FROM flights)
), files AS (
    SELECT DISTINCT file_name, unnest(['airline', 'arrival_delay']) AS profile FROM flight_lines
), cells AS (
    SELECT f.file_name, f.profile, code, bin, count(c.file_name) AS own, count(*) - own AS usual
    FROM files f JOIN counted c ON c.profile = f.profile AND coalesce(c.file_name, f.file_name) = f.file_name
    WHERE code IS NOT NULL OR bin IS NOT NULL
    GROUP BY f.file_name, f.profile, code, bin
), gaps AS (
    SELECT *, abs(sum(own) OVER part / nullif(sum(own) OVER whole, 0)
                  - sum(usual) OVER part / nullif(sum(usual) OVER whole, 0)) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY file_name, profile), part AS (PARTITION BY file_name, profile, code ORDER BY bin)
)
SELECT file_name, profile, coalesce(sum(own), 0)::BIGINT AS file_values,
       (SELECT count(code) + count(bin) FROM counted c WHERE c.file_name IS NULL AND c.profile = files.profile)
           AS baseline_values,
       max(gap) AS drift
FROM files LEFT JOIN gaps USING (file_name, profile)
GROUP BY file_name, files.profile
