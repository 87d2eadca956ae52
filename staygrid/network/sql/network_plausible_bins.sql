-- uses: rules, network_hourly_bins
SELECT * FROM network_hourly_bins
WHERE NOT EXISTS (
    SELECT 1 FROM rules WHERE kind = 'network_bound' AND target = variable AND (mean < low OR mean > high)
)
