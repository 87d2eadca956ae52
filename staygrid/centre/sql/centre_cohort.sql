-- uses: centre_stays, icu_readmissions
SELECT s.stay_id, s.subject_id, s.hadm_id, s.gender, s.admission_age AS age, s.race,
       s.hospital_expire_flag, s.hospstay_seq, s.los_icu, s.admittime, s.dischtime, s.icu_intime,
       s.icu_outtime, a.admission_type, a.insurance, a.deathtime, a.discharge_location,
       if(a.deathtime BETWEEN s.icu_intime AND s.icu_outtime, 1, 0) AS mort_icu,
       if(a.deathtime BETWEEN s.admittime AND s.dischtime, 1, 0) AS mort_hosp,
       r.readmission_30, s.max_bin
FROM centre_stays s JOIN admissions a USING (hadm_id) JOIN icu_readmissions r USING (stay_id)
