"""Expected schemas of the source tables."""

from staygrid.config import BASELINES, BENCHMARK_TASKS
from staygrid.layout import COMORBIDITIES

SCHEMAS = {
    "icustay_detail": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "gender": "string",
        "race": "string",
        "admission_age": "double",
        "hospital_expire_flag": "int",
        "hospstay_seq": "int",
        "icustay_seq": "int",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "icu_intime": "timestamp_ntz",
        "icu_outtime": "timestamp_ntz",
        "los_hospital": "double",
        "los_icu": "double",
        "sepsis3": "boolean",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "deathtime": "timestamp_ntz",
        "edregtime": "timestamp_ntz",
        "edouttime": "timestamp_ntz",
        "admission_type": "string",
        "admission_location": "string",
        "discharge_location": "string",
        "insurance": "string",
        "language": "string",
        "marital_status": "string",
        "race": "string",
        "hospital_expire_flag": "int",
        "gender": "string",
        "anchor_age": "int",
        "anchor_year_group": "string",
        "dod": "timestamp_ntz",
        "charlson": "struct<"
        + ", ".join(f"{flag}: int" for flag in COMORBIDITIES)
        + ">",
        "diagnoses": "array<struct<icd_code: string, icd_version: int>>",
    },
    "chartevents": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
    },
    "labevents": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "specimen_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
        "spec_type_desc": "string",
        "test_name": "string",
        "org_name": "string",
        "interpretation": "string",
    },
    "treatment_events": {
        "stay_id": "bigint",
        "itemid": "bigint",
        "starttime": "timestamp_ntz",
        "endtime": "timestamp_ntz",
        "amount": "double",
        "amountuom": "string",
        "rate": "double",
        "rateuom": "string",
        "patientweight": "double",
        "statusdescription": "string",
        "ventilation_status": "string",
        "antibiotic": "string",
        "route": "string",
    },
    "unit_patient": {
        "patientunitstayid": "bigint",
        "hospitalid": "bigint",
        "gender": "string",
        "age": "string",
        "ethnicity": "string",
        "hospitaladmitoffset": "int",
        "hospitaladmitsource": "string",
        "hospitaldischargeyear": "int",
        "hospitaldischargeoffset": "int",
        "hospitaldischargestatus": "string",
        "unitdischargeoffset": "int",
        "unitdischargelocation": "string",
        "unitdischargestatus": "string",
        "sepsis3": "boolean",
        "icd9codes": "array<string>",
    },
    "unit_lab": {
        "patientunitstayid": "bigint",
        "labname": "string",
        "labresultoffset": "int",
        "labresultrevisedoffset": "int",
        "labresult": "double",
    },
    "nursecharting": {
        "patientunitstayid": "bigint",
        "nursingchartoffset": "int",
        "nursingchartentryoffset": "int",
        "nursingchartcelltypecat": "string",
        "nursingchartcelltypevallabel": "string",
        "nursingchartcelltypevalname": "string",
        "nursingchartvalue": "string",
    },
    "microlab": {
        "patientunitstayid": "bigint",
        "culturetakenoffset": "int",
        "culturesite": "string",
        "organism": "string",
        "antibiotic": "string",
        "sensitivitylevel": "string",
    },
    "unit_treatments": {
        "patientunitstayid": "bigint",
        "drugname": "string",
        "drugordercancelled": "string",
        "drugorderoffset": "int",
        "drugstartoffset": "int",
        "drugstopoffset": "int",
        "cellpath": "string",
        "intakeoutputoffset": "int",
        "priorventstartoffset": "int",
        "priorventendoffset": "int",
    },
    "saved_predictions": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "age": "double",
        "gender": "string",
        "race": "string",
        **{
            f"{task.name}_{suffix}": "int" if suffix == "gt" else "double"
            for task in BENCHMARK_TASKS
            for suffix in ("gt", *(f"{model}_prob" for model in BASELINES))
        },
    },
    "concept_rules": {
        "rule_id": "bigint",
        "kind": "string",
        "target": "string",
        "itemid": "bigint",
        "code": "string",
        "code2": "string",
        "icd_version": "int",
        "low": "double",
        "high": "double",
        "low_open": "boolean",
        "high_open": "boolean",
        "shift": "double",
        "factor": "double",
    },
}

CLINICAL_TABLES = {
    "centre": (
        "icustay_detail",
        "admissions",
        "chartevents",
        "labevents",
        "treatment_events",
    ),
    "network": (
        "unit_patient",
        "unit_lab",
        "nursecharting",
        "microlab",
        "unit_treatments",
    ),
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
