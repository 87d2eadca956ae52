-- uses: comparable_stays
SELECT source, 'age' AS measure, age AS value, 40 AS k FROM comparable_stays
UNION ALL
SELECT source, 'los_days', if(los_days > 30, 30, los_days), 60 FROM comparable_stays
