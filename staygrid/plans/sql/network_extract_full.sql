-- uses: network_intervention_table, network_split
-- uses: centre_plausible_bins AS fitted_bins, bin_statistics AS stats
-- uses: network_cohort AS stays, network_plausible_bins AS bins, network_culture_bins AS cultures
-- uses: imputed_cells AS cells, vital_arrays AS vital
SELECT stay_id, bin, split, [coalesce(x, 0) FOR x IN vitals] AS vitals, f.* EXCLUDE (stay_id, bin)
FROM vital JOIN network_intervention_table f USING (stay_id, bin) JOIN network_split USING (stay_id)
