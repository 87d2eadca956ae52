"""Feature names and column order, shared by both sources. Code references features by name."""

SOURCES = ("centre", "network")

# Measured variables, in column order.
VARIABLES = tuple("""
    so2 po2 pco2 fio2 ph baseexcess bicarbonate totalco2 hematocrit hemoglobin chloride calcium
    temperature potassium sodium lactate glucose heart_rate sbp dbp mbp sbp_ni dbp_ni mbp_ni
    resp_rate wbc basophils eosinophils lymphocytes monocytes neutrophils atypical_lymphocytes
    bands immature_granulocytes metamyelocytes nrbc troponin_t ck_mb ntprobnp albumin
    total_protein aniongap bun calcium_chem creatinine fibrinogen inr pt ptt mch mchc mcv
    platelet rbc rdw alt alp ast amylase bilirubin_total bilirubin_direct bilirubin_indirect
    ck_cpk ggt ld_ldh gcs crp weight uo central_venous_pressure creatinine_urine magnesium
    peak_inspiratory_pressure phosphate plateau_pressure positive_end_expiratory_pressure
    positive_end_expiratory_pressure_set red_blood_cell_count_urine tidal_volume_observed
    total_protein_urine white_blood_cell_count_urine ph_urine
    """.split())

# Treatments with a binary indicator, in column order.
TREATMENTS = tuple("""
    vent antibiotic dopamine epinephrine norepinephrine phenylephrine vasopressin dobutamine
    milrinone heparin crrt rbc_trans platelets_trans ffp_trans colloid_bolus crystalloid_bolus
    """.split())

# Charlson comorbidities, in column order.
COMORBIDITIES = tuple("""
    myocardial_infarct congestive_heart_failure peripheral_vascular_disease
    cerebrovascular_disease dementia chronic_pulmonary_disease rheumatic_disease
    peptic_ulcer_disease mild_liver_disease diabetes_without_cc diabetes_with_cc paraplegia
    renal_disease malignant_cancer severe_liver_disease metastatic_solid_tumor aids
    """.split())

# Any of these drugs indicates shock.
VASOPRESSORS = (
    "dopamine",
    "epinephrine",
    "norepinephrine",
    "phenylephrine",
    "vasopressin",
)

# A recorded PEEP implies mechanical ventilation, so it indicates respiratory failure.
PEEP = "positive_end_expiratory_pressure"
PEEP_VARIABLES = (PEEP, "positive_end_expiratory_pressure_set")

# Patient cohorts defined by a single comorbidity.
CHRONIC_GROUPS = {
    "chf": "congestive_heart_failure",
    "copd": "chronic_pulmonary_disease",
}

CULTURE_FINDINGS = ("screen", "positive_culture", "has_sensitivity")
CULTURE_SITES = tuple(sorted(f"cul_site{number}" for number in range(14)))

# Measurement columns in order, as (names, suffixes) blocks. Each name takes every suffix.
VITAL_BLOCKS = (
    (VARIABLES[: VARIABLES.index("alt")], ("_mean", "_count")),
    (CULTURE_FINDINGS, ("_last", "_mask")),
    (VARIABLES[VARIABLES.index("alt") :], ("_mean", "_count")),
    (CULTURE_SITES, ("",)),
)
VITAL_COLUMNS = tuple(
    name + suffix
    for names, suffixes in VITAL_BLOCKS
    for name in names
    for suffix in suffixes
)

_SUFFIX_TYPES = {"mean": "double", "count": "bigint"}
VITAL_TYPES = {
    name: _SUFFIX_TYPES.get(name.rsplit("_", 1)[1], "int") for name in VITAL_COLUMNS
}

FEATURES = VITAL_COLUMNS + TREATMENTS
