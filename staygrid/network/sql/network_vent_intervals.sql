-- uses: network_cohort
SELECT DISTINCT stay_id, priorventstartoffset AS start_offset, priorventendoffset AS end_offset,
       floor(greatest(start_offset, 0) / 60)::INT AS start_bin,
       floor(least(end_offset, unitdischargeoffset) / 60)::INT AS end_bin
FROM unit_treatments JOIN network_cohort ON stay_id = patientunitstayid
WHERE start_offset IS NOT NULL AND end_offset IS NOT NULL AND (start_offset > 0 OR end_offset > 0)
  AND start_bin <= end_bin
