WITH levels AS (
    SELECT n_stays, count(*) AS n_patients
    FROM (SELECT count(*) AS n_stays FROM icustay_detail GROUP BY subject_id)
    GROUP BY n_stays
)
SELECT *, 100 * n_patients / sum(n_patients) OVER () AS pct,
       100 * (sum(n_patients) OVER (ORDER BY n_stays DESC) - n_patients) / sum(n_patients) OVER () AS pct_more
FROM levels
