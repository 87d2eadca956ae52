-- Both sources' intervention tables, one row per stay, bin and treatment.
-- uses: centre_intervention_table, network_intervention_table
UNPIVOT (
    SELECT 'centre' AS source, * FROM centre_intervention_table
    UNION ALL
    SELECT 'network', * FROM network_intervention_table
)
ON COLUMNS(* EXCLUDE (source, stay_id, bin)) INTO NAME treatment VALUE flag
