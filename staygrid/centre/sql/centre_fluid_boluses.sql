-- uses: centre_stays
WITH infusions AS (
    SELECT * REPLACE (if(isnan(rate), NULL, rate) AS rate, if(isnan(amount), NULL, amount) AS amount,
                      if(isnan(patientweight), NULL, patientweight) AS patientweight)
    FROM treatment_events
)
SELECT stay_id, target AS treatment, starttime, endtime,
       round(CASE amountuom WHEN 'ml' THEN amount WHEN 'L' THEN amount * 1000 END) AS amount_ml
FROM infusions JOIN centre_stays USING (stay_id) JOIN concept_rules USING (itemid)
WHERE kind = 'bolus' AND starttime < icu_outtime AND endtime > icu_intime
  AND statusdescription <> 'Rewritten'
  AND CASE target
      WHEN 'colloid_bolus' THEN
          (rateuom = 'mL/hour' AND rate > 100) OR (rateuom = 'mL/min' AND rate > 100 / 60)
          OR (rateuom = 'mL/kg/hour' AND rate * patientweight > 100)
      WHEN 'crystalloid_bolus' THEN
          (rateuom = 'mL/hour' AND rate > 248) OR (rateuom = 'mL/min' AND rate > 248 / 60)
          OR (rate IS NULL AND ((amountuom = 'L' AND amount > 0.248) OR (amountuom = 'ml' AND amount > 248)))
      END
