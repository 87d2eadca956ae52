-- uses: network_comorbidities, network_drug_orders
WITH episodes AS (
    SELECT stay_id, 'shock' AS patient_group, start_offset, end_offset FROM network_drug_orders
    WHERE treatment IN ('dopamine', 'epinephrine', 'norepinephrine', 'phenylephrine', 'vasopressin')
    UNION
    SELECT patientunitstayid, 'arf', priorventstartoffset, priorventendoffset FROM unit_treatments
    WHERE priorventstartoffset IS NOT NULL AND priorventendoffset IS NOT NULL
)
SELECT stay_id, patient_group
FROM episodes JOIN unit_patient ON patientunitstayid = stay_id
WHERE unitdischargeoffset IS NOT NULL
  AND floor(least(end_offset, unitdischargeoffset) / 60) > floor(greatest(start_offset, 0) / 60)
UNION
SELECT patientunitstayid, 'arf'
FROM unit_lab JOIN unit_patient USING (patientunitstayid) JOIN concept_rules ON code = labname
WHERE kind = 'lab' AND target = 'positive_end_expiratory_pressure' AND labresult BETWEEN 0 AND 30
UNION
SELECT patientunitstayid, 'sepsis_3' FROM unit_patient WHERE sepsis3
UNION
SELECT stay_id, 'chf' FROM network_comorbidities WHERE congestive_heart_failure = 1
UNION
SELECT stay_id, 'copd' FROM network_comorbidities WHERE chronic_pulmonary_disease = 1
