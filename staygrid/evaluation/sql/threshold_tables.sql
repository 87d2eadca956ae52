-- uses: cases
SELECT task, model, pct::INT AS threshold_pct, count(*) FILTER (score >= pct / 100) AS n_flagged,
       coalesce(avg(label) FILTER (score >= pct / 100), 0) AS "precision",
       coalesce(avg((score >= pct / 100)::INT) FILTER (label = 1), 0) AS recall
FROM cases, generate_series(5, 50, 5) AS thresholds(pct)
GROUP BY task, model, pct
