-- Each row becomes a JSON object, in which a missing value is a bare null or NaN.
WITH records AS (
    SELECT 'icustay_detail' AS table_name, to_json(t) AS record FROM icustay_detail t
    UNION ALL SELECT 'admissions', to_json(t) FROM admissions t
    UNION ALL SELECT 'chartevents', to_json(t) FROM chartevents t
    UNION ALL SELECT 'labevents', to_json(t) FROM labevents t
    UNION ALL SELECT 'treatment_events', to_json(t) FROM treatment_events t
    UNION ALL SELECT 'unit_patient', to_json(t) FROM unit_patient t
    UNION ALL SELECT 'unit_lab', to_json(t) FROM unit_lab t
    UNION ALL SELECT 'nursecharting', to_json(t) FROM nursecharting t
    UNION ALL SELECT 'microlab', to_json(t) FROM microlab t
    UNION ALL SELECT 'unit_treatments', to_json(t) FROM unit_treatments t
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(json_extract(record, '$.*')) AS cell
    FROM records
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL OR cell::VARCHAR IN ('null', 'NaN')) AS n_missing,
       100 * n_missing / n_rows AS missing_pct
FROM cells
GROUP BY table_name, column_name
