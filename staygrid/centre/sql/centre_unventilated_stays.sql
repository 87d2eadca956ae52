-- uses: centre_cohort, centre_treatment_intervals
SELECT stay_id, max_bin, age, if(gender IN ('M', 'F'), gender, 'Other') AS gender, mort_hosp
FROM centre_cohort
WHERE stay_id NOT IN (SELECT stay_id FROM centre_treatment_intervals WHERE treatment = 'vent')
