-- The 82 variables and the position of each one's mean among the 184 measurement columns.
SELECT variable, 2 * (number - 1) + if(number > 55, 6, 0) AS position
FROM unnest([
    'so2', 'po2', 'pco2', 'fio2', 'ph', 'baseexcess', 'bicarbonate', 'totalco2', 'hematocrit',
    'hemoglobin', 'chloride', 'calcium', 'temperature', 'potassium', 'sodium', 'lactate', 'glucose',
    'heart_rate', 'sbp', 'dbp', 'mbp', 'sbp_ni', 'dbp_ni', 'mbp_ni', 'resp_rate', 'wbc', 'basophils',
    'eosinophils', 'lymphocytes', 'monocytes', 'neutrophils', 'atypical_lymphocytes', 'bands',
    'immature_granulocytes', 'metamyelocytes', 'nrbc', 'troponin_t', 'ck_mb', 'ntprobnp', 'albumin',
    'total_protein', 'aniongap', 'bun', 'calcium_chem', 'creatinine', 'fibrinogen', 'inr', 'pt', 'ptt',
    'mch', 'mchc', 'mcv', 'platelet', 'rbc', 'rdw', 'alt', 'alp', 'ast', 'amylase', 'bilirubin_total',
    'bilirubin_direct', 'bilirubin_indirect', 'ck_cpk', 'ggt', 'ld_ldh', 'gcs', 'crp', 'weight', 'uo',
    'central_venous_pressure', 'creatinine_urine', 'magnesium', 'peak_inspiratory_pressure',
    'phosphate', 'plateau_pressure', 'positive_end_expiratory_pressure',
    'positive_end_expiratory_pressure_set', 'red_blood_cell_count_urine', 'tidal_volume_observed',
    'total_protein_urine', 'white_blood_cell_count_urine', 'ph_urine'
]) WITH ORDINALITY AS listed(variable, number)
