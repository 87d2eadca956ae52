-- uses: centre_static_table, network_static_table, centre_hourly_bins, network_hourly_bins, all_interventions
WITH statics AS (
    SELECT 'centre' AS source, stay_id IN (SELECT stay_id FROM centre_hourly_bins) AS measured, * EXCLUDE (age)
    FROM centre_static_table
    UNION ALL BY NAME
    SELECT 'network' AS source, stay_id IN (SELECT stay_id FROM network_hourly_bins) AS measured, * EXCLUDE (age)
    FROM network_static_table
), per_stay AS (
    SELECT source, 'vital' AS table_name, max_bin + 1 AS n_rows, measured AS has_data FROM statics
    UNION ALL
    SELECT source, 'intervention', count(DISTINCT bin), max(flag) = 1 FROM all_interventions
    GROUP BY source, stay_id
    UNION ALL
    SELECT source, 'static', 1,
           coalesce(myocardial_infarct, congestive_heart_failure, peripheral_vascular_disease,
                    cerebrovascular_disease, dementia, chronic_pulmonary_disease, rheumatic_disease,
                    peptic_ulcer_disease, mild_liver_disease, diabetes_without_cc, diabetes_with_cc,
                    paraplegia, renal_disease, malignant_cancer, severe_liver_disease,
                    metastatic_solid_tumor, aids) IS NOT NULL
    FROM statics
)
SELECT source, table_name, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_stays, 0::BIGINT AS n_absent,
       0::BIGINT AS n_extra, count(*) FILTER (NOT has_data) AS n_blank
FROM per_stay
GROUP BY source, table_name
