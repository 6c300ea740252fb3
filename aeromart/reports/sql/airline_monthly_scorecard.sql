WITH months AS (
    SELECT year, month, airline, airline_name, count(*) AS flights,
           count(*) FILTER (arrival_delay < 15) / count(*) AS on_time_share, avg(arrival_delay) AS average_arrival_delay
    FROM loaded_flights
    GROUP BY ALL
)
SELECT m.*, (rank() OVER (PARTITION BY m.year, m.month ORDER BY m.on_time_share DESC))::INT AS month_rank,
       m.on_time_share - p.on_time_share AS share_change
FROM months m LEFT JOIN months p ON p.airline = m.airline AND p.year * 12 + p.month + 1 = m.year * 12 + m.month
