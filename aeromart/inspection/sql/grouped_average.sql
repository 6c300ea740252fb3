SELECT label AS airline_name, flights AS count, mean FROM report_means WHERE report = 'airlines'
