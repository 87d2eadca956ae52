-- uses: punctual_hourly_bins, centre_hourly_bins
SELECT merged.*, punctual.mean AS old_mean, coalesce(punctual.n, 0) AS old_n
FROM centre_hourly_bins merged LEFT JOIN punctual_hourly_bins punctual USING (stay_id, bin, variable)
