-- uses: network_cohort AS stays, network_hourly_bins AS bins, network_culture_bins AS cultures
-- uses: raw_cells AS cells, vital_arrays AS vital
SELECT * FROM vital
