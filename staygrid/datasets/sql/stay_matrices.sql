-- Each stay's 200 series in double precision.
-- uses: combined_feature_panel
WITH cells AS (
    SELECT source, stay_id, mort_hosp, bin, unnest(range(200)) AS feature,
           unnest(vitals || [vent, antibiotic, dopamine, epinephrine, norepinephrine, phenylephrine,
                             vasopressin, dobutamine, milrinone, heparin, crrt, rbc_trans, platelets_trans,
                             ffp_trans, colloid_bolus, crystalloid_bolus]::DOUBLE[]) AS value
    FROM combined_feature_panel
), series AS (
    SELECT source, stay_id, mort_hosp, feature, list(value ORDER BY bin) AS by_bin FROM cells GROUP BY ALL
)
SELECT source, stay_id, mort_hosp, max(len(by_bin))::INT AS n_bins, list(by_bin ORDER BY feature) AS matrix
FROM series
GROUP BY ALL
