-- uses: centre_stays, centre_panel_entries AS matched, valid_numbers AS valid
WITH specimens AS (
    SELECT specimen_id, max(subject_id) AS subject_id, max(hadm_id) AS hadm_id, max(charttime) AS charttime
    FROM valid GROUP BY specimen_id
), results AS (
    SELECT specimen_id, target AS variable, max(reading) AS value FROM valid GROUP BY ALL
)
SELECT stay_id, specimen_id, charttime, variable, value
FROM specimens JOIN centre_stays USING (subject_id, hadm_id) JOIN results USING (specimen_id)
WHERE charttime BETWEEN icu_intime AND icu_outtime
