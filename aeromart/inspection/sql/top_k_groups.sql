SELECT label AS airport_name, flights AS count, mean
FROM report_means
WHERE report = 'airports'
ORDER BY mean DESC, label
LIMIT 10
