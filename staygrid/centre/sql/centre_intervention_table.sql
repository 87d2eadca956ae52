-- uses: centre_stays AS stays, centre_treatment_intervals AS intervals, treatment_flags AS flags
SELECT * FROM flags
