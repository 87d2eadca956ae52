-- uses: centre_extract_cultures, network_extract_raw
WITH culture_columns(column_name, position) AS (
    VALUES ('screen_last', 110), ('positive_culture_last', 112), ('has_sensitivity_last', 114)
    UNION ALL
    SELECT 'cul_site' || site, 169 + row_number() OVER (ORDER BY site::VARCHAR) FROM range(14) AS sites(site)
), cells AS (
    SELECT source, column_name, vitals[position + 1] AS value
    FROM (SELECT 'centre' AS source, vitals FROM centre_extract_cultures
          UNION ALL SELECT 'network', vitals FROM network_extract_raw), culture_columns
)
SELECT source, column_name, count(value) AS n_available, count(*) FILTER (value = 1) AS n_on,
       100 * n_available / count(*) AS available_pct, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, median(value) AS median, max(value) AS max_value
FROM cells
GROUP BY source, column_name
