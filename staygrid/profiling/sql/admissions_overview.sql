WITH diagnosed AS (SELECT unnest(diagnoses) AS diagnosis FROM admissions)
SELECT count(DISTINCT subject_id) AS n_patients, count(*) AS n_admissions,
       (SELECT count(*) FROM diagnosed) AS n_diagnoses,
       (SELECT count(DISTINCT diagnosis.icd_code) FROM diagnosed) AS n_icd_codes,
       100 * avg(hospital_expire_flag) AS mortality_pct,
       median((epoch_us(dischtime) - epoch_us(admittime)) / 1e6 / 86400) AS median_los_days,
       (SELECT avg(age) FROM (SELECT max(anchor_age) AS age FROM admissions GROUP BY subject_id))
           AS mean_anchor_age,
       100 * count(DISTINCT subject_id) FILTER (dod IS NOT NULL) / nullif(n_patients, 0) AS dod_pct,
       min(admittime) AS first_admit, max(admittime) AS last_admit,
       ((epoch_us(last_admit) - epoch_us(first_admit)) // 86400000000) / 365 AS span_years
FROM admissions
