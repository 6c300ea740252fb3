SELECT line_no, arrival_delay FROM flights WHERE arrival_delay IS NOT NULL
