SELECT * FROM star_sizes WHERE table_name <> 'f_flights'
