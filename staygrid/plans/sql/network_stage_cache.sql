-- uses: network_cohort, network_lab_results, network_vital_signs, network_bedside_readings
-- uses: network_culture_bins, network_vent_intervals, network_drug_intervals, network_fluid_spans
-- uses: network_comorbidities
SELECT 'network_cohort' AS stage, count(*) AS n_rows, count(DISTINCT stay_id) AS n_stays, true AS reused
FROM network_cohort
UNION ALL
SELECT 'network_lab_results', count(*), count(DISTINCT stay_id), true FROM network_lab_results
UNION ALL
SELECT 'network_vital_signs', count(*), count(DISTINCT stay_id), true FROM network_vital_signs
UNION ALL
SELECT 'network_bedside_readings', count(*), count(DISTINCT stay_id), false FROM network_bedside_readings
UNION ALL
SELECT 'network_culture_bins', count(*), count(DISTINCT stay_id), false FROM network_culture_bins
UNION ALL
SELECT 'network_vent_intervals', count(*), count(DISTINCT stay_id), false FROM network_vent_intervals
UNION ALL
SELECT 'network_drug_intervals', count(*), count(DISTINCT stay_id), false FROM network_drug_intervals
UNION ALL
SELECT 'network_fluid_spans', count(*), count(DISTINCT stay_id), false FROM network_fluid_spans
UNION ALL
SELECT 'network_comorbidities', count(*), count(DISTINCT stay_id), false FROM network_comorbidities
