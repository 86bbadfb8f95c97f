SELECT * EXCLUDE (row_no) FROM numbered_grid WHERE row_no <= 100
