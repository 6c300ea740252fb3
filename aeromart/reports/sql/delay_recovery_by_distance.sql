SELECT floor(distance / 250)::BIGINT * 250 AS band_start, count(*) AS flights,
       avg(departure_delay - arrival_delay) AS average_gain,
       stddev_samp(departure_delay - arrival_delay) AS gain_stddev,
       count(*) FILTER (arrival_delay < 15) / count(*) AS recovered_share,
       if(count(DISTINCT departure_delay) > 1 AND count(DISTINCT arrival_delay) > 1,
          corr(departure_delay, arrival_delay), NULL) AS delay_correlation
FROM loaded_flights
WHERE departure_delay >= 15
GROUP BY 1
