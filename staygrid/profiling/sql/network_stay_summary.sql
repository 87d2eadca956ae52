WITH support AS (
    SELECT patientunitstayid,
           bool_or(priorventstartoffset > 0 OR priorventendoffset > 0) AS ventilated,
           bool_or(cellpath ILIKE '%crrt%') AS dialysed
    FROM unit_treatments
    GROUP BY patientunitstayid
), parsed AS (
    SELECT *, try_cast(
        regexp_extract(age, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE
    ) AS number
    FROM unit_patient
)
SELECT patientunitstayid AS stay_id,
       CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' ELSE 'Other' END AS gender,
       age, CASE WHEN age = '> 89' THEN 90 WHEN isfinite(number) THEN number END AS age_numeric,
       ethnicity, round(unitdischargeoffset / 60, 2) AS icu_los_hours,
       hospitaldischargeyear, hospitalid, hospitaladmitsource,
       CASE WHEN hospitaldischargestatus ILIKE '%expired%' THEN 1
            WHEN hospitaldischargestatus ILIKE '%alive%' THEN 0 END AS hospital_expire_flag,
       CASE WHEN unitdischargestatus ILIKE '%expired%' THEN 1
            WHEN unitdischargestatus ILIKE '%alive%' THEN 0 END AS death_in_icu,
       if(ventilated, 1, 0) AS ventilation, if(dialysed, 1, 0) AS crrt
FROM parsed LEFT JOIN support USING (patientunitstayid)
