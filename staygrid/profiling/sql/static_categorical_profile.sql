-- uses: static_text_cells AS cells, value_ranking
SELECT table_name AS source, column_name, place, value, n, pct, totals.n_distinct, totals.n_missing, missing_pct
FROM (
    SELECT table_name, column_name, count(DISTINCT value) AS n_distinct, count(*) - count(value) AS n_missing,
           100 * n_missing / count(*) AS missing_pct
    FROM cells GROUP BY table_name, column_name
) totals
LEFT JOIN (FROM value_ranking WHERE place <= 3) USING (table_name, column_name)
