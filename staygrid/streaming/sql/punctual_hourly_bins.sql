-- uses: punctual_chart_rows, punctual_chart_rows AS chartevents, centre_hourly_bins
SELECT * FROM centre_hourly_bins
