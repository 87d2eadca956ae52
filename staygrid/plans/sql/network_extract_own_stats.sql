-- uses: network_hourly_bins, network_hourly_bins AS fitted_bins, bin_statistics AS stats
-- uses: network_cohort AS stays, network_hourly_bins AS bins, network_culture_bins AS cultures
-- uses: imputed_cells AS cells, vital_arrays AS vital
SELECT stay_id, bin, [coalesce(x, 0) FOR x IN vitals] AS vitals FROM vital
