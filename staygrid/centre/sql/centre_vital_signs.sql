-- uses: centre_stays, centre_vital_readings
PIVOT (
    SELECT v.* FROM centre_vital_readings v JOIN centre_stays USING (stay_id)
    WHERE charttime BETWEEN icu_intime AND icu_outtime
)
ON variable IN ('heart_rate', 'sbp', 'dbp', 'mbp', 'sbp_ni', 'dbp_ni', 'mbp_ni', 'resp_rate',
                'temperature', 'so2', 'glucose')
USING max(value)
GROUP BY stay_id, charttime
