-- uses: centre_stay_summary
WITH flags AS (
    SELECT stay_id, outcome, flag
    FROM centre_stay_summary UNPIVOT INCLUDE NULLS (flag FOR outcome IN (
        hospital_expire_flag, death_in_icu, sepsis, invasive_vent, crrt
    ))
), pairs AS (
    SELECT a.outcome AS outcome_a, b.outcome AS outcome_b, count(a.flag + b.flag) AS n, corr(a.flag, b.flag) AS r
    FROM flags a JOIN flags b USING (stay_id)
    GROUP BY ALL
)
SELECT outcome_a, outcome_b, n, CASE WHEN abs(r) < 1e-9 THEN 0 WHEN isfinite(r) THEN r END AS correlation
FROM pairs
