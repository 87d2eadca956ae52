-- uses: rules, network_cohort
SELECT stay_id, nursingchartoffset AS chartoffset, r.*,
       try_cast(regexp_extract(
           nursingchartvalue, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
       ) AS DOUBLE) AS number
FROM nursecharting
JOIN network_cohort ON stay_id = patientunitstayid
JOIN rules r ON code = nursingchartcelltypevallabel AND code2 = nursingchartcelltypevalname
WHERE kind = 'nurse_single' AND nursingchartoffset >= 0
