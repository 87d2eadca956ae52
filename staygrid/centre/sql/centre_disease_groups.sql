WITH episodes AS (
    SELECT stay_id, target FROM treatment_events JOIN concept_rules USING (itemid) WHERE kind = 'episode'
), members AS (
    SELECT stay_id, 'sepsis_3' AS patient_group FROM icustay_detail WHERE sepsis3
    UNION
    SELECT stay_id, 'shock' FROM episodes
    WHERE target IN ('dopamine', 'epinephrine', 'norepinephrine', 'phenylephrine', 'vasopressin')
    UNION
    SELECT stay_id, 'arf' FROM episodes WHERE target = 'vent'
    UNION
    SELECT stay_id, 'arf' FROM chartevents JOIN concept_rules USING (itemid)
    WHERE kind = 'chart_extra'
      AND target IN ('positive_end_expiratory_pressure', 'positive_end_expiratory_pressure_set')
    UNION
    SELECT stay_id, 'arf'
    FROM labevents JOIN concept_rules USING (itemid) JOIN icustay_detail USING (subject_id)
    WHERE kind = 'lab_extra' AND target = 'positive_end_expiratory_pressure'
      AND charttime BETWEEN icu_intime AND icu_outtime
    UNION
    SELECT stay_id, 'chf' FROM icustay_detail JOIN admissions USING (hadm_id)
    WHERE charlson.congestive_heart_failure = 1
    UNION
    SELECT stay_id, 'copd' FROM icustay_detail JOIN admissions USING (hadm_id)
    WHERE charlson.chronic_pulmonary_disease = 1
)
SELECT * FROM members WHERE stay_id IN (SELECT stay_id FROM icustay_detail)
