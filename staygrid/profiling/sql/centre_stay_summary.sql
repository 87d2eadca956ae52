WITH support AS (
    SELECT stay_id,
           list(ventilation_status) FILTER (kind = 'episode' AND target = 'vent') AS statuses,
           bool_or(kind = 'span' AND target = 'crrt') AS dialysed
    FROM treatment_events JOIN concept_rules USING (itemid)
    GROUP BY stay_id
)
SELECT stay_id, s.subject_id, s.hadm_id, s.gender, admission_age, s.race, los_icu, los_hospital,
       icu_intime, icu_outtime, hospstay_seq, icustay_seq, s.hospital_expire_flag,
       if(deathtime BETWEEN icu_intime AND icu_outtime, 1, 0) AS death_in_icu,
       if(sepsis3, 1, 0) AS sepsis,
       if(list_has_any(statuses, ['InvasiveVent', 'Tracheostomy']), 1, 0) AS invasive_vent,
       if(list_has_any(statuses, ['SupplementalOxygen', 'NonInvasiveVent', 'HFNC']), 1, 0) AS noninvasive_vent,
       if(len(statuses) > 0, 1, 0) AS ventilation,
       if(dialysed, 1, 0) AS crrt
FROM icustay_detail s LEFT JOIN admissions USING (hadm_id) LEFT JOIN support USING (stay_id)
