WITH records AS (
    SELECT patientunitstayid AS stay_id, generate_subscripts(icd9codes, 1) AS record,
           string_split(unnest(icd9codes), ',') AS codes
    FROM unit_patient
), listed AS (
    SELECT stay_id, record, generate_subscripts(codes, 1) AS place, trim(unnest(codes), ' ') AS icd_code
    FROM records
), matched AS (
    SELECT DISTINCT stay_id, target AS comorbidity, record, place
    FROM listed JOIN concept_rules ON left(icd_code, length(code)) BETWEEN code AND code2
    WHERE kind = 'comorbidity' AND icd_code <> ''
)
SELECT stay_id, comorbidity, count(*) AS n_codes, count(*) FILTER (place = 1) AS n_leading
FROM matched
GROUP BY stay_id, comorbidity
