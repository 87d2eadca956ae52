-- uses: rules, network_cohort
SELECT stay_id, nursingchartoffset AS chartoffset, nursingchartentryoffset AS entryoffset,
       try_cast(nursingchartvalue AS DOUBLE) AS number, r.*
FROM nursecharting
JOIN network_cohort ON stay_id = patientunitstayid
JOIN rules r ON code = nursingchartcelltypevallabel AND code2 = nursingchartcelltypevalname
WHERE kind = 'nurse_vital' AND nursingchartoffset >= 0
  AND nursingchartcelltypecat IN ('Vital Signs', 'Scores', 'Other Vital Signs and Infusions')
  AND regexp_full_match(nursingchartvalue, '-?\d+(\.\d*)?')
