-- uses: rules, centre_hourly_bins
SELECT * FROM centre_hourly_bins
WHERE NOT EXISTS (
    SELECT 1 FROM rules WHERE kind = 'centre_bound' AND target = variable AND (mean < low OR mean > high)
)
