WITH cells AS (
    SELECT 'admissions' AS table_name, key_name, id
    FROM admissions UNPIVOT INCLUDE NULLS (id FOR key_name IN (hadm_id, subject_id))
    UNION ALL SELECT 'icustay_detail', key_name, id
    FROM icustay_detail UNPIVOT INCLUDE NULLS (id FOR key_name IN (stay_id, hadm_id, subject_id))
    UNION ALL SELECT 'unit_patient', key_name, id
    FROM unit_patient UNPIVOT INCLUDE NULLS (id FOR key_name IN (patientunitstayid, hospitalid))
    UNION ALL SELECT 'chartevents', 'stay_id', stay_id FROM chartevents
    UNION ALL SELECT 'labevents', 'specimen_id', specimen_id FROM labevents
    UNION ALL SELECT 'nursecharting', 'patientunitstayid', patientunitstayid FROM nursecharting
)
SELECT table_name, key_name, count(*) AS n_rows, n_rows - count(id) AS n_null, count(DISTINCT id) AS n_keys,
       n_keys = n_rows AS is_unique, count(id) / nullif(n_keys, 0) AS rows_per_key,
       nullif(max(copies), 0) AS max_rows
FROM (SELECT *, count(id) OVER (PARTITION BY table_name, key_name, id) AS copies FROM cells)
GROUP BY table_name, key_name
