-- uses: network_bedside_entries AS matched, valid_numbers AS valid
SELECT stay_id, chartoffset, target AS variable,
       if(target = 'central_venous_pressure', round(reading), reading) AS value
FROM valid
