SELECT table_name, row_count, 0::BIGINT AS violations FROM star_sizes
