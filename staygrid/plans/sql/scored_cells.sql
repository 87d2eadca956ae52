-- The cells standardised by `stats`, with their latest earlier value and their stay's mean.
-- uses: raw_cells AS measured
WITH scored AS (
    SELECT stay_id, bin, position, least(n, 1) AS n,
           CASE WHEN spread >= 1e-9 THEN (mean - centre) / spread WHEN n > 0 THEN 0 END AS score
    FROM measured LEFT JOIN stats USING (variable)
)
SELECT *,
       last_value(score IGNORE NULLS) OVER (PARTITION BY stay_id, position ORDER BY bin) AS carried,
       avg(score) OVER (PARTITION BY stay_id, position) AS stay_mean
FROM scored
