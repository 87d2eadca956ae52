SELECT patientunitstayid AS stay_id, gender, age, ethnicity,
       CASE WHEN hospitaldischargestatus ILIKE '%alive%' THEN 0
            WHEN hospitaldischargestatus ILIKE '%expired%' THEN 1 END AS hosp_mort,
       round(unitdischargeoffset / 60)::INT AS icu_los_hours,
       hospitaladmitoffset, hospitaldischargeoffset, unitdischargeoffset, hospitaladmitsource,
       unitdischargelocation,
       CASE WHEN unitdischargestatus ILIKE '%alive%' THEN 0
            WHEN unitdischargestatus ILIKE '%expired%' THEN 1 END AS icu_mort,
       hospitaldischargeyear, hospitalid, floor(unitdischargeoffset / 60)::INT AS max_bin
FROM unit_patient
WHERE icu_los_hours BETWEEN 24 AND 240 AND NOT coalesce(regexp_full_match(age, '[0-9]|1[0-7]'), false)
