-- Shock patients of 40 or older with first stays of 12 to 480 hours, in four-hour bins.
-- uses: centre_disease_groups
SELECT *, 4 * 3600000000 AS bin_us, ((epoch_us(icu_outtime) - epoch_us(icu_intime)) // bin_us)::INT AS max_bin
FROM icustay_detail
WHERE hadm_id IN (SELECT hadm_id FROM admissions)
  AND stay_id IN (SELECT stay_id FROM centre_disease_groups WHERE patient_group = 'shock')
  AND hospstay_seq = 1 AND icustay_seq = 1 AND admission_age >= 40 AND NOT isnan(admission_age)
  AND icu_outtime BETWEEN icu_intime + INTERVAL 12 HOUR AND icu_intime + INTERVAL 480 HOUR
