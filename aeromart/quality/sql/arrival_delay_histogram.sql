SELECT bin, bin_start, bin_start + 2 AS bin_end, count(arrival_delay) AS count
FROM (SELECT range::INT AS bin, range::INT * 2 - 60 AS bin_start FROM range(120))
LEFT JOIN (SELECT if(arrival_delay = 180, 179, arrival_delay) AS arrival_delay FROM flights)
    ON arrival_delay >= bin_start AND arrival_delay < bin_start + 2
GROUP BY bin, bin_start
