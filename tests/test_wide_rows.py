"""Test that sparse values are expanded into wide hourly rows in Spark."""

import math
import random

from staygrid.operators.dense import SeriesSpec
from staygrid.operators.grid import add_stay_matrices, build_time_grid
from tests.support import frame, collect_sorted

BINNED_SCHEMA = "stay_id long, bin int, variable string, mean double, n long"


def test_time_grid_uses_narrow_arrow_output_and_preserves_all_values(spark, capsys):
    rng = random.Random(5)
    variables = [f"v{i}" for i in range(45)]
    means = [None, math.nan, -math.inf, 0.0, -0.0, 1e-300, 2.5, -7.25]
    binned_rows = [
        (stay_id, bin_index, name, rng.choice(means), rng.randint(1, 4))
        for stay_id in range(1, 12)
        for name in variables
        for bin_index in rng.sample(range(6), 6 if stay_id == 5 else rng.randrange(3))
    ]
    binned_df = frame(spark, BINNED_SCHEMA, binned_rows)
    stays_df = frame(
        spark,
        "stay_id long, max_bin int",
        [(stay_id, stay_id % 7) for stay_id in range(12)],
    )
    value_fill_pairs = (("mean", "null"), ("n", "zero"), ("mean", "held"))
    series_specs = [
        SeriesSpec(name, *pair) for name in variables for pair in value_fill_pairs
    ]
    value_types = {"mean": "double", "n": "bigint"}
    column_types = {
        f"c{i}": value_types[spec.value] for i, spec in enumerate(series_specs)
    }

    grid_df = build_time_grid(
        binned_df, stays_df, series_specs, column_types, buckets=2
    )
    grid_df.explain()
    (arrow_plan_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    )
    assert "c0#" not in arrow_plan_line and "more fields" not in arrow_plan_line

    assert grid_df.dtypes == [
        ("stay_id", "bigint"),
        ("bin", "int"),
        *column_types.items(),
    ]
    matrices = collect_sorted(
        add_stay_matrices(binned_df, stays_df, series_specs), "stay_id", "matrix"
    )
    doubles_df = grid_df.selectExpr(
        "stay_id", "bin", *(f"double({name})" for name in column_types)
    )
    assert str(collect_sorted(doubles_df)) == str(
        [
            (stay_id, bin_index, *row)
            for stay_id, matrix in matrices
            for bin_index, row in enumerate(zip(*matrix))
        ]
    )
