-- uses: centre_cohort, centre_extract_full, network_cohort, network_stay_summary, network_extract_full
SELECT 'centre' AS source, stay_id, bin, age, if(gender IN ('M', 'F'), gender, 'Other') AS gender, mort_hosp,
       f.* EXCLUDE (stay_id, subject_id, hadm_id, bin, split)
FROM centre_extract_full f JOIN centre_cohort USING (stay_id)
UNION ALL
SELECT 'network', stay_id, bin, s.age_numeric, s.gender, hosp_mort, f.* EXCLUDE (stay_id, bin, split)
FROM network_extract_full f JOIN network_cohort USING (stay_id) JOIN network_stay_summary s USING (stay_id)
