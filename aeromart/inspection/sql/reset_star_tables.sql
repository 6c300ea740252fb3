SELECT 'before' AS moment, table_name, row_count FROM star_sizes
UNION ALL SELECT 'after', table_name, 0 FROM star_sizes
