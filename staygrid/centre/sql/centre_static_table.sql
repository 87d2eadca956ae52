-- uses: centre_cohort
SELECT c.*, unnest(a.charlson), a.anchor_year_group
FROM centre_cohort c JOIN admissions a USING (hadm_id)
