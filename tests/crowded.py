"""Synthetic tables whose values are sampled from small sets of edge cases.

Low-cardinality IDs, timestamps and codes produce frequent ties, overlaps, reversed intervals,
shared admissions and items that match multiple rules.
"""

import random
from datetime import timedelta
from math import inf, nan

from staygrid.layout import COMORBIDITIES, CULTURE_SITES, PEEP_VARIABLES, TREATMENTS
from staygrid.sources.schemas import SCHEMAS
from tests.messy import NON_NULL_COLUMNS, UNIQUE_KEY_TABLES
from tests.ward import START

TIMES = [START + timedelta(minutes=210 * step) for step in range(24)] + [
    START + timedelta(days=1)
]
OFFSETS = [
    -61,
    -1,
    0,
    1,
    59,
    60,
    400,
    700,
    1409,
    1410,
    1440,
    1499,
    1500,
    2000,
    2**31 - 1,
    -(2**31),
]
NUMBERS = [-1.0, 0.0, 0.25, 1.5, 2.0, 5.0, 30.0, 100.0, 248.0, 249.0, nan]
NUMERIC_STRINGS = [
    "1",
    "2.",
    ".5",
    "-3.5",
    "+4",
    " 5",
    "6\n",
    "1e1",
    "1e999",
    "1d",
    "NaN",
    "",
    "30",
    "٣",
]
CODES = ["a", "A", "ab", "b", "b ", "é", "a.b", ""]
STATUSES = ["Alive", "EXPIRED", "alive, then expired", ""]
MEASURED_VARIABLES = [
    "temperature",
    "sbp",
    "sbp_ni",
    "central_venous_pressure",
    *PEEP_VARIABLES,
]

TARGETS_BY_KIND = (
    dict.fromkeys(["vital", "nurse_vital"], MEASURED_VARIABLES[:3])
    | dict.fromkeys(
        ["chart_single", "chart_extra", "panel", "lab_extra"], MEASURED_VARIABLES
    )
    | dict.fromkeys(
        ["lab", "nurse_single", "centre_bound", "network_bound"], MEASURED_VARIABLES
    )
    | dict.fromkeys(["episode", "dose", "drug"], TREATMENTS[:3])
    | dict.fromkeys(["culture_site", "specimen_site"], CULTURE_SITES)
    | {"bolus": TREATMENTS[-2:], "span": ["crrt", "vent"], "title": CODES}
    | {"comorbidity": COMORBIDITIES[:6]}
)

VALUES_BY_COLUMN = {
    **dict.fromkeys(["stay_id", "patientunitstayid"], range(130)),
    **dict.fromkeys(["subject_id", "hadm_id", "hospitalid"], range(6)),
    **dict.fromkeys(["hospstay_seq", "icustay_seq"], [1] * 9 + [2]),
    **dict.fromkeys(["valuenum", "labresult", "rate"], [*NUMBERS, inf, -inf]),
    **dict.fromkeys(["value", "nursingchartvalue"], NUMERIC_STRINGS),
    **dict.fromkeys(["hospitaldischargestatus", "unitdischargestatus"], STATUSES),
    "itemid": range(8),
    "specimen_id": range(1500),
    "icu_intime": TIMES[:12],
    "low": [None, nan, 0.0, 1.5],
    "high": [None, nan, 30.0, 248.0],
    "shift": [0.0, 0.0, -32.0],
    "factor": [1.0, 1.0, 0.5, -2.0],
    "rateuom": ["mL/hour", "mL/min", "mL/kg/hour", "ml/hour"],
    "amountuom": ["ml", "L", "mL"],
    "statusdescription": ["Stopped", "Stopped", "Rewritten"],
    "ventilation_status": ["InvasiveVent", "HFNC", "hfnc"],
    "test_name": ["MRSA SCREEN", "screen"],
    "org_name": ["NEGATIVE", "", "yeast"],
    "organism": ["no growth", "", "yeast"],
    "sensitivitylevel": ["Sensitive", "Resistant", ""],
    "nursingchartcelltypecat": ["Vital Signs", "Scores", "Other"],
    "drugordercancelled": ["No", "No", "no"],
    "cellpath": [
        "CRRT|Plasma",
        "RBC, red blood cell",
        "colloid",
        "urine",
        "urine",
        "urine",
    ],
}
VALUES_BY_TYPE = {
    "timestamp_ntz": TIMES,
    "double": NUMBERS,
    "string": CODES,
    "boolean": [True, False],
}
ROW_COUNTS = {
    "concept_rules": 170,
    "treatment_events": 500,
    "unit_treatments": 300,
    "unit_lab": 20_000,
}


def generate_dense_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def get_candidate_values(column: str, dtype: str) -> list:
        if column.endswith("offset"):
            return OFFSETS
        if column.endswith("_prob"):
            return [-0.1, 0.0, 0.15, 0.5, 0.7, 1.0, 1.1, nan]
        if (column, dtype) == ("age", "string"):
            return ["17", "017", "18", "> 89", "", " 40", "1e999"]
        if column == "charlson":
            return [{name: rng.choice([0, 1, None]) for name in COMORBIDITIES}]
        if column == "diagnoses":
            return [[], [None], [(rng.choice(CODES), rng.choice([0, 1, None]))] * 2]
        if column == "icd9codes":
            return [rng.choices([*CODES, None], k=rng.randrange(4))]
        return VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE.get(dtype) or [0, 1, 2]

    def sample_value(column: str, dtype: str):
        is_null = column not in NON_NULL_COLUMNS and rng.random() < 0.07
        return None if is_null else rng.choice(get_candidate_values(column, dtype))

    tables = {}
    for name, columns in SCHEMAS.items():
        n_rows = ROW_COUNTS.get(name, 120 if name in UNIQUE_KEY_TABLES else 6000)
        tables[name] = [
            {c: sample_value(c, dtype) for c, dtype in columns.items()}
            for _ in range(n_rows)
        ]
        if name in UNIQUE_KEY_TABLES:
            for row_id, row in enumerate(tables[name]):
                row[next(iter(columns))] = row_id
    for rule in tables["concept_rules"]:
        rule["kind"] = rng.choice(list(TARGETS_BY_KIND))
        rule["target"] = rng.choice(TARGETS_BY_KIND[rule["kind"]])
    return tables
