WITH codes AS (
    SELECT patientunitstayid AS stay_id, unnest(icd9codes) AS icd FROM unit_patient
), counted AS (
    PIVOT (
        SELECT stay_id, target
        FROM codes LEFT JOIN (SELECT * FROM concept_rules WHERE kind = 'comorbidity')
          ON left(icd, length(code)) BETWEEN code AND code2
    )
    ON target IN ('myocardial_infarct', 'congestive_heart_failure', 'peripheral_vascular_disease',
                  'cerebrovascular_disease', 'dementia', 'chronic_pulmonary_disease', 'rheumatic_disease',
                  'peptic_ulcer_disease', 'mild_liver_disease', 'diabetes_without_cc', 'diabetes_with_cc',
                  'paraplegia', 'renal_disease', 'malignant_cancer', 'severe_liver_disease',
                  'metastatic_solid_tumor', 'aids')
    USING count(*)
    GROUP BY stay_id
)
SELECT stay_id, (COLUMNS(* EXCLUDE (stay_id)) > 0)::INT
FROM (SELECT patientunitstayid AS stay_id FROM unit_patient) LEFT JOIN counted USING (stay_id)
