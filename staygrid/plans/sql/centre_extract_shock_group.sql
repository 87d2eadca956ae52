-- uses: centre_shock_stays AS centre_stays, centre_extract_raw, centre_intervention_table
SELECT stay_id, bin, vitals, f.* EXCLUDE (stay_id, bin)
FROM centre_extract_raw JOIN centre_intervention_table f USING (stay_id, bin)
