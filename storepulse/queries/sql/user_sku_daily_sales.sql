-- uses: sales_grid
SELECT * FROM sales_grid
