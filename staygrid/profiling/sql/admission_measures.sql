SELECT 'centre' AS source, 'age' AS measure, max(anchor_age)::DOUBLE AS value, 50 AS k
FROM admissions GROUP BY subject_id
UNION ALL
SELECT 'centre', 'los_days', if(los_days > 30, 30, los_days), 50
FROM (SELECT (epoch_us(dischtime) - epoch_us(admittime)) / 1e6 / 86400 AS los_days FROM admissions)
