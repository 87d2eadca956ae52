-- uses: variables, centre_extract_raw, network_extract_raw
WITH cells AS (
    SELECT source, variable, vitals[position + 1] AS value, vitals[position + 2] AS n
    FROM (SELECT 'centre' AS source, vitals FROM centre_extract_raw
          UNION ALL SELECT 'network', vitals FROM network_extract_raw), variables
)
SELECT source, variable, count(*) FILTER (n > 0) AS n_measured, 100 * n_measured / count(*) AS measured_pct,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, median(value) AS median,
       max(value) AS max_value
FROM cells
GROUP BY source, variable
