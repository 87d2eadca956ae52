-- uses: network_vital_entries AS matched, valid_numbers AS valid
PIVOT valid
ON target IN ('heart_rate', 'sbp', 'dbp', 'mbp', 'sbp_ni', 'dbp_ni', 'mbp_ni', 'resp_rate',
              'temperature', 'so2')
USING avg(reading)
GROUP BY stay_id, chartoffset, entryoffset
