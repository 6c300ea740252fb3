SELECT label AS airline_name, mean AS average_delay
FROM report_means
WHERE report = 'airlines'
ORDER BY mean DESC, label
LIMIT 10
