-- uses: network_lab_results
SELECT * FROM network_lab_results
