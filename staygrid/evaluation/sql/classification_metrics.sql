-- uses: cases
SELECT task, model, count(*) AS n_total,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       coalesce(avg(label) FILTER (score >= 0.5), 0) AS "precision",
       coalesce(avg((score >= 0.5)::INT) FILTER (label = 1), 0) AS recall,
       avg(((score >= 0.5) = (label = 1))::INT) AS accuracy,
       avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss
FROM (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS clipped FROM cases)
GROUP BY task, model
