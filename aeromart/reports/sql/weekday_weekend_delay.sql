SELECT label = 'Weekend' AS is_weekend, mean AS average_arrival_delay, label AS day_type
FROM report_means
WHERE report = 'day_type'
