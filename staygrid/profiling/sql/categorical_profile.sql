-- uses: category_cells AS cells, value_ranking
SELECT * FROM value_ranking WHERE place <= 10
