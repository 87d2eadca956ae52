-- uses: centre_stays, centre_vital_readings
SELECT stay_id, ((epoch_us(charttime) - epoch_us(icu_intime)) // bin_us)::INT AS bin, variable,
       avg(value) AS mean, count(*) AS n
FROM centre_vital_readings JOIN centre_stays USING (stay_id)
WHERE charttime BETWEEN icu_intime AND icu_outtime
GROUP BY ALL
