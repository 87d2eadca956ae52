-- uses: network_drug_intervals, network_fluid_spans, network_vent_intervals
SELECT stay_id, treatment, start_bin, end_bin FROM network_drug_intervals
UNION ALL
SELECT stay_id, treatment, start_bin, end_bin FROM network_fluid_spans
UNION ALL
SELECT stay_id, 'vent', start_bin, end_bin FROM network_vent_intervals
