"""Generate a dirty copy of the sample tables with injected nulls, NaNs and duplicate rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from staygrid.sources.schemas import SCHEMAS

UNIQUE_KEY_TABLES = (
    "icustay_detail admissions unit_patient saved_predictions concept_rules".split()
)
NON_NULL_COLUMNS = """
    subject_id itemid specimen_id patientunitstayid kind target low_open high_open shift factor
""".split()


def write_messy_copy(source_dir: str, output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        indices = np.arange(table.num_rows)
        for col_idx, column in enumerate(table.column_names):
            if column in NON_NULL_COLUMNS or (
                col_idx == 0 and name in UNIQUE_KEY_TABLES
            ):
                continue
            values = table[column].take(
                pa.array(indices, mask=rng.random(len(indices)) < 0.02)
            )
            if pa.types.is_floating(values.type):
                values = pc.if_else(rng.random(len(indices)) < 0.01, np.nan, values)
            table = table.set_column(col_idx, column, values)
        if name not in UNIQUE_KEY_TABLES:
            indices = np.append(indices, rng.choice(indices, len(indices) // 20))
        pq.write_table(
            table.take(rng.permutation(indices)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
