-- uses: centre_stays, centre_vital_readings, centre_lab_panels, centre_extra_readings
WITH readings AS (
    SELECT stay_id, charttime, variable, value FROM centre_vital_readings
    UNION ALL
    SELECT stay_id, charttime, variable, value FROM centre_lab_panels
    UNION ALL
    SELECT stay_id, charttime, variable, value FROM centre_extra_readings
)
SELECT stay_id, ((epoch_us(charttime) - epoch_us(icu_intime)) // bin_us)::INT AS bin, variable,
       if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean, count(*) AS n
FROM readings JOIN centre_stays USING (stay_id)
WHERE charttime BETWEEN icu_intime AND icu_outtime
GROUP BY ALL
