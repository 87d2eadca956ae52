-- uses: variables, centre_hourly_bins, centre_plausible_bins, network_hourly_bins, network_plausible_bins
WITH measured AS (
    SELECT 'centre' AS source, variable, count(*) AS n_all FROM centre_hourly_bins GROUP BY ALL
    UNION ALL
    SELECT 'network', variable, count(*) FROM network_hourly_bins GROUP BY ALL
), kept AS (
    SELECT source, variable, count(*) AS n_kept, avg(mean) AS centre, stddev_samp(mean) AS spread
    FROM (
        SELECT 'centre' AS source, * FROM centre_plausible_bins
        UNION ALL
        SELECT 'network', * FROM network_plausible_bins
    )
    GROUP BY ALL
)
SELECT source, variable, coalesce(n_kept, 0) AS n_bins, coalesce(n_all, 0) - n_bins AS n_outliers,
       if(abs(centre) < 1e-9, 0, centre) AS mean, if(spread < 1e-9, 0, spread) AS std
FROM (SELECT unnest(['centre', 'network']) AS source, variable FROM variables)
LEFT JOIN measured USING (source, variable)
LEFT JOIN kept USING (source, variable)
