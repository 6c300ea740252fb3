SELECT phase, table_name, if(phase = 'reset', 0, row_count) AS row_count, phase = 'repeat' AS refused
FROM (SELECT *, unnest(['load', 'repeat', 'reset', 'reload']) AS phase FROM star_sizes)
