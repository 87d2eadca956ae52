-- uses: centre_extract_imputed, centre_intervention_table, centre_split
SELECT stay_id, subject_id, hadm_id, bin, split, vitals, f.* EXCLUDE (stay_id, bin)
FROM centre_extract_imputed
JOIN centre_intervention_table f USING (stay_id, bin)
JOIN centre_split USING (stay_id)
