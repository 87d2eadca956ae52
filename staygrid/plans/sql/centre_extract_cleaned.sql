-- uses: centre_stays AS stays, centre_plausible_bins AS bins, no_cultures AS cultures
-- uses: raw_cells AS cells, vital_arrays AS vital
SELECT stay_id, subject_id, hadm_id, bin, vitals FROM vital JOIN stays USING (stay_id)
