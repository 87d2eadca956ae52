WITH banded AS (
    SELECT hospital_expire_flag, admission_type, insurance,
           CASE WHEN anchor_age <= 0 THEN NULL WHEN anchor_age <= 30 THEN '18-30'
                WHEN anchor_age <= 50 THEN '31-50' WHEN anchor_age <= 65 THEN '51-65'
                WHEN anchor_age <= 80 THEN '66-80' WHEN anchor_age <= 100 THEN '81+' END AS age_band
    FROM admissions
)
SELECT dimension, group_name, count(hospital_expire_flag) AS n_admissions,
       100 * avg(hospital_expire_flag) AS mortality_pct
FROM (UNPIVOT banded ON age_band, admission_type, insurance INTO NAME dimension VALUE group_name)
GROUP BY ALL
