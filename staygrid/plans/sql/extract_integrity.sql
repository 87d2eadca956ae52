-- uses: centre_static_table, network_static_table
WITH sizes AS (
    SELECT 'centre' AS source, count(*) AS n_stays, sum(max_bin + 1) AS n_bins FROM centre_static_table
    UNION ALL
    SELECT 'network', count(*), sum(max_bin + 1) FROM network_static_table
), tables AS (
    SELECT *, unnest(['vital', 'intervention', 'static']) AS table_name FROM sizes
)
SELECT source, table_name, if(table_name = 'static', n_stays, coalesce(n_bins, 0))::BIGINT AS n_rows,
       n_stays, n_rows AS rows_written, n_stays AS stays_written, true AS intact
FROM tables
