-- uses: rules
SELECT l.specimen_id, l.subject_id, l.hadm_id, l.charttime, l.valuenum AS number, r.*
FROM labevents l JOIN rules r USING (itemid)
WHERE kind = 'panel'
