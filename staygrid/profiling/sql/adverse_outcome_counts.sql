-- uses: centre_stay_summary
SELECT *, 100 * n_stays / sum(n_stays) OVER () AS pct,
       100 * sum(n_stays) OVER (ORDER BY n_outcomes DESC) / sum(n_stays) OVER () AS pct_at_least
FROM (SELECT death_in_icu + sepsis + invasive_vent + crrt AS n_outcomes, count(*) AS n_stays
      FROM centre_stay_summary GROUP BY ALL)
