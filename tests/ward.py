"""Synthetic patient records that cover the boundary cases of the extraction rules."""

from datetime import datetime, timedelta
from math import nan

# Daylight saving time starts 2.5 hours after this timestamp in the test time zone.
START = datetime(2021, 3, 13, 23, 30)


def time_at(**offset) -> datetime:
    return START + timedelta(**offset)


def _stay_row(stay_id, duration, subject=None, start=START, **overrides):
    ids = {"stay_id": stay_id, "subject_id": subject or stay_id, "hadm_id": stay_id}
    defaults = {"admission_age": 60.0, "hospstay_seq": 1, "icustay_seq": 1}
    times = {"icu_intime": start, "icu_outtime": start + duration}
    return (
        ids
        | defaults
        | times
        | {"admittime": start, "dischtime": start + 2 * duration}
        | overrides
    )


def chart_row(stay_id, item_id, chart_time, numeric_value, text_value=None):
    ids = {"stay_id": stay_id, "subject_id": stay_id, "itemid": item_id}
    return ids | {
        "charttime": chart_time,
        "storetime": chart_time,
        "valuenum": numeric_value,
        "value": text_value,
    }


def _lab_row(specimen_id, item_id, chart_time, numeric_value, admission=1):
    ids = {
        "subject_id": 1,
        "hadm_id": admission,
        "specimen_id": specimen_id,
        "itemid": item_id,
    }
    return ids | {"charttime": chart_time, "valuenum": numeric_value}


def given(item_id, start, end=None, **overrides):
    fields = {
        "starttime": start,
        "endtime": end,
        "statusdescription": "FinishedRunning",
    }
    return {"stay_id": 1, "itemid": item_id} | fields | overrides


def _patient_row(stay_id, los_minutes, age="50", codes=None):
    stay = {"patientunitstayid": stay_id, "unitdischargeoffset": los_minutes}
    return stay | {"age": age, "icd9codes": codes}


def rule(kind, target, **overrides):
    defaults = {"low_open": False, "high_open": False, "shift": 0.0, "factor": 1.0}
    return {"kind": kind, "target": target} | defaults | overrides


DAY = timedelta(hours=24)
PULSE, FAHRENHEIT, CUFF, PRESSURE, SODIUM, GLUCOSE, VENT, SALINE, DIALYSIS, DOPAMINE = (
    range(1, 11)
)

_STAYS = [
    _stay_row(1, DAY),
    _stay_row(2, DAY - timedelta(minutes=1)),
    _stay_row(3, 10 * DAY),
    _stay_row(4, 10 * DAY + timedelta(minutes=1)),
    _stay_row(5, 2 * DAY, admission_age=nan),
    _stay_row(6, DAY, subject=1, start=time_at(days=31), hospstay_seq=2),
    _stay_row(7, DAY, subject=3, start=time_at(days=40, seconds=1), hospstay_seq=2),
    _stay_row(8, DAY, subject=9, start=time_at(days=6), hospstay_seq=2),
    _stay_row(9, timedelta(hours=27)),
]

_RULES = [
    rule("vital", "heart_rate", itemid=PULSE, low=0.0, low_open=True),
    rule(
        "vital",
        "temperature",
        itemid=FAHRENHEIT,
        low=70,
        high=120,
        shift=-32,
        factor=1 / 1.8,
    ),
    rule("vital", "sbp", itemid=CUFF),
    rule("vital", "sbp_ni", itemid=CUFF),
    rule("chart_extra", "positive_end_expiratory_pressure", itemid=PRESSURE),
    rule("panel", "sodium", itemid=SODIUM),
    rule("panel", "glucose", itemid=GLUCOSE),
    rule("episode", "vent", itemid=VENT),
    rule("episode", "dopamine", itemid=DOPAMINE),
    rule("bolus", "crystalloid_bolus", itemid=SALINE),
    rule("span", "crrt", itemid=DIALYSIS),
    rule("centre_bound", "heart_rate", high=390.0),
    rule("centre_bound", "positive_end_expiratory_pressure", high=30.0),
    rule("lab", "ph", code="pH", low=6.5, high=8.5),
    rule("lab", "fio2", code="FiO2", low=0.2, high=1.0, factor=100.0),
    rule("lab", "fio2", code="FiO2", low=20.0, high=100.0),
    rule("nurse_vital", "heart_rate", code="Pulse", code2="Rate"),
    rule("drug", "heparin", code="hep (iv)"),
    rule("comorbidity", "congestive_heart_failure", code="428", code2="428"),
]

TABLES = {
    "concept_rules": [row | {"rule_id": rule_id} for rule_id, row in enumerate(_RULES)],
    "icustay_detail": _STAYS,
    "admissions": [
        {"hadm_id": stay["hadm_id"], "subject_id": stay["subject_id"]}
        | ({"deathtime": time_at(hours=30)} if stay["stay_id"] == 9 else {})
        for stay in _STAYS
    ],
    "chartevents": [
        chart_row(1, PULSE, time_at(minutes=10), 60.0),
        chart_row(1, PULSE, time_at(minutes=10), 80.0),
        chart_row(1, PULSE, time_at(minutes=40), 100.0),
        chart_row(1, PULSE, time_at(minutes=50), 0.0),
        chart_row(1, PULSE, time_at(minutes=50), nan),
        chart_row(1, PULSE, time_at(hours=3), 390.0),
        chart_row(1, PULSE, time_at(hours=4), 391.0),
        chart_row(1, PULSE, time_at(hours=24), 70.0),
        chart_row(1, PULSE, time_at(hours=24, seconds=1), 71.0),
        chart_row(1, FAHRENHEIT, START, 99.0),
        chart_row(1, FAHRENHEIT, START, 37.0),
        chart_row(3, CUFF, time_at(hours=25), 120.0),
        chart_row(3, PRESSURE, time_at(hours=2), 99.0, "99"),
        chart_row(3, PRESSURE, time_at(hours=6), 8.0, " 5. "),
    ],
    "labevents": [
        _lab_row(1, GLUCOSE, time_at(hours=1), 90.0),
        _lab_row(1, SODIUM, time_at(hours=2), 140.0),
        _lab_row(1, SODIUM, time_at(hours=2), 141.0),
        _lab_row(2, SODIUM, time_at(hours=5), 150.0, admission=None),
    ],
    "treatment_events": [
        given(VENT, time_at(minutes=30), time_at(hours=2)),
        given(DOPAMINE, time_at(hours=-2), START),
        given(DOPAMINE, time_at(hours=9), time_at(hours=7)),
        given(DIALYSIS, time_at(minutes=70)),
        given(DIALYSIS, time_at(minutes=310)),
        given(
            SALINE,
            time_at(hours=10),
            time_at(hours=10.5),
            rate=248.0,
            rateuom="mL/hour",
        ),
        given(
            SALINE,
            time_at(hours=12),
            time_at(hours=12.5),
            rate=249.0,
            rateuom="mL/hour",
        ),
        given(
            SALINE,
            time_at(hours=14),
            time_at(hours=14.5),
            rate=nan,
            amount=0.25,
            amountuom="L",
        ),
    ],
    "unit_patient": [
        _patient_row(1, 1440, codes=["428.0"]),
        _patient_row(2, 1409),
        _patient_row(3, 1410, codes=["038.9, 428.0"]),
        _patient_row(4, 2000, age="17"),
        _patient_row(5, 2000, age="> 89", codes=[]),
        _patient_row(6, 2000, age=None, codes=[None]),
    ],
    "unit_lab": [
        (1, "pH", 5, 10, 7.3),
        (1, "pH", 5, 20, 7.4),
        (1, "pH", 5, 20, 7.5),
        (1, "pH", 5, 30, 5.0),
        (1, "FiO2", 60, 60, 0.5),
        (1, "FiO2", 120, 120, 50.0),
        (1, "FiO2", 180, 180, 5.0),
    ],
    "nursecharting": [
        (1, minute, minute, "Vital Signs", "Pulse", "Rate", text)
        for minute, text in zip(
            [10, 10, 40, 50, -1, 1500], ["60", "80.", "100", "90\n", "9", "9"]
        )
    ],
    "unit_treatments": [
        (1, "HEP (IV) drip", "No", -120, None, -1),
        (1, "Hep (iv)", "No", 30, None, 9000),
        (1, "hep iv", "No", 0, None, 60),
        (1, None, None, None, None, None, "Output|CRRT plasma", 70),
        (1, None, None, None, None, None, "Output|crrt", 310),
    ],
}
