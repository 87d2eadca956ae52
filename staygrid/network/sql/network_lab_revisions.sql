-- The revisions whose rows agree on one result, each with its rules.
-- uses: rules, network_cohort
WITH agreed AS (
    SELECT stay_id, labname, labresultoffset, labresultrevisedoffset, max(labresult) AS number
    FROM unit_lab JOIN network_cohort ON stay_id = patientunitstayid
    WHERE labresultoffset >= 0 AND labresultrevisedoffset IS NOT NULL AND NOT isnan(labresult)
    GROUP BY ALL
    HAVING count(DISTINCT labresult) = 1
)
SELECT * FROM agreed JOIN rules ON kind = 'lab' AND code = labname
