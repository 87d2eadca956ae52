-- uses: network_cohort AS stays, network_treatment_intervals AS intervals, treatment_flags AS flags
SELECT * FROM flags
