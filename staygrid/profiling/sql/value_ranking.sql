-- Every value of `cells` with its place, share and its column's totals.
WITH totals AS (
    SELECT table_name, column_name, count(value) AS n_present, count(DISTINCT value) AS n_distinct,
           count(*) - count(value) AS n_missing
    FROM cells GROUP BY ALL
), counts AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value))::INT AS place,
       value, n, 100 * n / n_present AS pct, n_distinct, n_missing
FROM counts JOIN totals USING (table_name, column_name)
