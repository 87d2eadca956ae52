-- uses: centre_vital_readings
SELECT stay_id, variable, charttime, value
FROM centre_vital_readings JOIN icustay_detail USING (stay_id)
WHERE charttime >= icu_intime AND (icu_outtime IS NULL OR charttime <= icu_outtime)
QUALIFY charttime = max(charttime) OVER (PARTITION BY stay_id, variable)
