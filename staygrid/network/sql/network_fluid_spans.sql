-- uses: network_cohort
-- Spans are formed before the cohort is joined: the other order trips an assertion in DuckDB 2.0.0.
WITH keywords(treatment, pattern) AS (
    VALUES ('crrt', 'crrt'), ('rbc_trans', 'rbc|red blood cell'), ('ffp_trans', 'plasma|ffp'),
           ('platelets_trans', 'platelet'), ('colloid_bolus', 'colloid'), ('crystalloid_bolus', 'crystalloid')
),
spans AS (
    SELECT patientunitstayid AS stay_id, treatment, count(*) AS n_entries,
           min(intakeoutputoffset) AS first_offset, max(intakeoutputoffset) AS last_offset
    FROM unit_treatments
    JOIN keywords ON regexp_matches(lower(cellpath), pattern)
    WHERE intakeoutputoffset IS NOT NULL
    GROUP BY ALL
)
SELECT stay_id, treatment,
       floor(greatest(first_offset, 0) / 60)::INT AS start_bin,
       floor(least(last_offset, unitdischargeoffset) / 60)::INT AS end_bin,
       n_entries
FROM spans
JOIN network_cohort USING (stay_id)
WHERE start_bin <= end_bin
