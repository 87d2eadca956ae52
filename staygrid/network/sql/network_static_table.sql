-- uses: network_cohort, network_comorbidities
SELECT c.* EXCLUDE (hospitalid, max_bin), 0 AS unitadmitoffset, max_bin, f.* EXCLUDE (stay_id), hospitalid
FROM network_cohort c JOIN network_comorbidities f ON f.stay_id = c.stay_id
