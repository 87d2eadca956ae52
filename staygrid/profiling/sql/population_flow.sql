-- uses: centre_stays, network_cohort, stay_split, task_labels
WITH admitted AS (
    FROM icustay_detail WHERE hadm_id IN (SELECT hadm_id FROM admissions)
), first_stays AS (
    FROM admitted WHERE hospstay_seq = 1 AND icustay_seq = 1
), branches AS (
    SELECT source, split AS stage FROM stay_split UNION ALL SELECT source, task FROM task_labels
), stages(source, stage, parent, n_stays) AS (
    SELECT 'centre', 'all', NULL, count(*) FROM icustay_detail
    UNION ALL SELECT 'centre', 'admitted', 'all', count(*) FROM admitted
    UNION ALL SELECT 'centre', 'first_stay', 'admitted', count(*) FROM first_stays
    UNION ALL SELECT 'centre', 'adult', 'first_stay', count(*) FROM first_stays
              WHERE admission_age >= 18 AND NOT isnan(admission_age)
    UNION ALL SELECT 'centre', 'cohort', 'adult', count(*) FROM centre_stays
    UNION ALL SELECT 'network', 'all', NULL, count(*) FROM unit_patient
    UNION ALL SELECT 'network', 'adult', 'all', count(*) FROM unit_patient
              WHERE NOT coalesce(regexp_full_match(age, '[0-9]|1[0-7]'), false)
    UNION ALL SELECT 'network', 'cohort', 'adult', count(*) FROM network_cohort
    UNION ALL
    SELECT s.source, n.stage, 'cohort', count(b.stage)
    FROM unnest(['centre', 'network']) AS s(source)
    CROSS JOIN unnest(['train', 'dev', 'test', 'hosp_mort_24h_gap4h', 'arf_2h_gap4h', 'arf_6h_gap4h',
                       'shock_2h_gap4h', 'shock_6h_gap4h']) AS n(stage)
    LEFT JOIN branches b ON b.source = s.source AND b.stage = n.stage
    GROUP BY s.source, n.stage
)
SELECT own.*, above.n_stays - own.n_stays AS n_excluded, 100 * own.n_stays / nullif(above.n_stays, 0) AS kept_pct
FROM stages own LEFT JOIN stages above ON above.source = own.source AND above.stage = own.parent
