-- uses: centre_plausible_bins, centre_train_bins AS fitted_bins, bin_statistics AS stats
-- uses: centre_stays AS stays, centre_plausible_bins AS bins, no_cultures AS cultures
-- uses: forward_filled_cells AS cells, vital_arrays AS vital
SELECT stay_id, subject_id, hadm_id, bin, [coalesce(x, 0) FOR x IN vitals] AS vitals
FROM vital JOIN stays USING (stay_id)
