-- uses: centre_stay_summary
SELECT year(icu_intime)::INT AS icu_year, count(*) AS n_stays,
       sum(invasive_vent)::BIGINT AS n_invasive_vent, sum(ventilation)::BIGINT AS n_any_vent,
       100 * n_invasive_vent / n_stays AS invasive_vent_pct, 100 * n_any_vent / n_stays AS any_vent_pct
FROM centre_stay_summary
WHERE icu_intime IS NOT NULL
GROUP BY icu_year
