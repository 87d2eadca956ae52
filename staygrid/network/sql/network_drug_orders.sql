SELECT patientunitstayid AS stay_id, target AS treatment,
       if(target = 'antibiotic', drugstartoffset, drugorderoffset) AS start_offset,
       drugstopoffset AS end_offset
FROM unit_treatments JOIN concept_rules ON kind = 'drug' AND contains(lower(drugname), code)
WHERE drugordercancelled = 'No' AND start_offset IS NOT NULL AND end_offset IS NOT NULL
