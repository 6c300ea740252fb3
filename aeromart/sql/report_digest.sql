-- The three standard reports as one table.
SELECT report, label,
       (row_number() OVER (PARTITION BY report ORDER BY if(report = 'day_type', 0, mean) DESC, label))::INT AS place,
       mean AS average_delay
FROM report_means
WHERE report <> 'airports' OR flights > 50000
QUALIFY place <= 10
