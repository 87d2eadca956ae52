-- One reading per stay, chart time and vital sign, whether or not the time lies in a stay.
-- uses: centre_vital_entries AS matched, valid_numbers AS valid
SELECT stay_id, charttime, target AS variable,
       if(target = 'temperature', round(avg(reading)::DECIMAL(38, 9), 2)::DOUBLE, avg(reading)) AS value
FROM valid
GROUP BY stay_id, charttime, target
