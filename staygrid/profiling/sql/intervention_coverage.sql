-- uses: all_interventions
SELECT source, treatment, sum(flag)::BIGINT AS n_bins_on, 100 * n_bins_on / count(*) AS hours_active_pct,
       count(DISTINCT stay_id) FILTER (flag = 1) AS n_stays_on,
       100 * n_stays_on / count(DISTINCT stay_id) AS stays_with_any_pct
FROM all_interventions
GROUP BY source, treatment
