-- uses: centre_stays
WITH cultures AS (
    SELECT stay_id, charttime, ((epoch_us(charttime) - epoch_us(icu_intime)) // bin_us)::INT AS bin,
           (SELECT max(target) FROM concept_rules WHERE kind = 'specimen_site' AND code = spec_type_desc) AS site,
           if(contains(test_name, 'SCREEN'), 1, 0) AS screen,
           if(org_name <> 'NEGATIVE', 1, 0) AS positive_culture,
           if(interpretation IS NOT NULL, 1, 0) AS has_sensitivity
    FROM labevents JOIN centre_stays USING (subject_id)
    WHERE spec_type_desc IS NOT NULL AND charttime BETWEEN icu_intime AND icu_outtime
)
SELECT stay_id, bin,
       last(site ORDER BY charttime, site) FILTER (site IS NOT NULL) AS site,
       last(screen ORDER BY charttime, screen) AS screen,
       last(positive_culture ORDER BY charttime, positive_culture) AS positive_culture,
       last(has_sensitivity ORDER BY charttime, has_sensitivity) AS has_sensitivity
FROM cultures
GROUP BY stay_id, bin
