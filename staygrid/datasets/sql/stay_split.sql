-- uses: centre_split, network_split
SELECT 'centre' AS source, * FROM centre_split UNION ALL SELECT 'network', * FROM network_split
