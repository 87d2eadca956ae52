-- Elements 158 and 160 of vitals are the counts of the two end-expiratory pressures.
-- uses: combined_feature_panel
WITH stays AS (
    SELECT source, stay_id, count(*) AS n_bins, max(mort_hosp) AS died,
           min(bin) FILTER (vent = 1 OR vitals[158] > 0 OR vitals[160] > 0) AS arf,
           min(bin) FILTER (1 IN (dopamine, epinephrine, norepinephrine, phenylephrine, vasopressin)) AS shock
    FROM combined_feature_panel
    GROUP BY source, stay_id
), onsets AS (
    SELECT source, stay_id, 'arf' AS outcome, arf AS onset, unnest([2, 6]) AS observed FROM stays
    UNION ALL
    SELECT source, stay_id, 'shock', shock, unnest([2, 6]) FROM stays
)
SELECT source, 'hosp_mort_24h_gap4h' AS task, stay_id, died AS label, NULL::INT AS onset_bin
FROM stays WHERE n_bins >= 28 AND died IS NOT NULL
UNION ALL
SELECT source, outcome || '_' || observed || 'h_gap4h', stay_id, (onset IS NOT NULL)::INT, onset
FROM onsets WHERE onset IS NULL OR onset >= observed + 4
