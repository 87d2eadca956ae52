-- The default cohort. bin_us is the width of a bin in microseconds.
SELECT *, 3600000000 AS bin_us, ((epoch_us(icu_outtime) - epoch_us(icu_intime)) // bin_us)::INT AS max_bin
FROM icustay_detail
WHERE hadm_id IN (SELECT hadm_id FROM admissions)
  AND hospstay_seq = 1 AND icustay_seq = 1 AND admission_age >= 18 AND NOT isnan(admission_age)
  AND icu_outtime BETWEEN icu_intime + INTERVAL 24 HOUR AND icu_intime + INTERVAL 240 HOUR
