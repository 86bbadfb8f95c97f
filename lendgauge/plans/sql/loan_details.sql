SELECT * FROM numbered_grid
