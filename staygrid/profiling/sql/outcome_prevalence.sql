-- uses: centre_stay_summary, network_stay_summary
WITH flags AS (
    SELECT 'centre' AS source, outcome, flag
    FROM centre_stay_summary UNPIVOT INCLUDE NULLS (flag FOR outcome IN (
        hospital_expire_flag, death_in_icu, sepsis, invasive_vent, noninvasive_vent, ventilation, crrt
    ))
    UNION ALL
    SELECT 'network', replace(outcome, 'ventilation', 'invasive_vent'), flag
    FROM network_stay_summary UNPIVOT INCLUDE NULLS (flag FOR outcome IN (
        hospital_expire_flag, death_in_icu, ventilation, crrt
    ))
)
SELECT source, outcome, count(*) AS n_stays, count(*) FILTER (flag = 1) AS n_with, 100 * n_with / n_stays AS pct
FROM flags
GROUP BY source, outcome
