-- uses: network_stay_summary
SELECT 'centre' AS source, gender, if(isnan(admission_age), NULL, admission_age) AS age,
       if(isnan(los_icu), NULL, los_icu) AS los_days
FROM icustay_detail
UNION ALL
SELECT 'network', gender, age_numeric, icu_los_hours / 24 FROM network_stay_summary
