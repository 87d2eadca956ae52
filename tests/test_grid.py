"""Tests comparing vectorised dense series with their element-wise SQL equivalents."""

import math
import random
import re

import pytest

from staygrid.functions.series import densify, forward_fill, impute
from staygrid.operators import dense
from staygrid.operators.dense import SeriesSpec
from staygrid.operators.grid import (
    collect_cells_by_slot,
    choose_bucket_count,
    stack_bins,
    add_stay_matrices,
    build_time_grid,
)
from tests.support import frame, collect_sorted


def test_time_grid_and_stay_matrices_match_sql_series(spark, monkeypatch):
    monkeypatch.setattr(dense, "BINS_PER_BATCH", 16)
    rng = random.Random(3)
    variables = ["a", "b", "never"]
    means = [
        None,
        math.nan,
        math.inf,
        0.0,
        1e-12,
        *(rng.gauss(0, 1) for _ in range(20)),
    ]
    cells = [
        (stay_id, bin_idx, name, rng.choice(means), rng.randint(1, 4))
        for stay_id in range(2, 60)
        for name in "ab"
        for bin_idx in rng.choices(range(12), k=rng.randrange(5))
    ]
    bins_df = frame(
        spark, "stay_id long, bin int, variable string, mean double, n long", cells
    )
    stays_df = frame(
        spark, "stay_id long, max_bin int", [(i, i % 20) for i in range(58)]
    )
    sql_exprs = {}
    for slot, name in enumerate(variables):
        args = (f"cells[{slot}]", "(max_bin + 1)")
        sql_exprs |= {
            SeriesSpec(name, "mean", "null"): densify(*args, "cell.mean", blank="NULL"),
            SeriesSpec(name, "n", "zero"): densify(*args, "cell.n", blank="0"),
            SeriesSpec(name, "one", "zero"): densify(*args, "1", blank="0"),
            SeriesSpec(name, "mean", "held"): forward_fill(*args),
            SeriesSpec(name, "mean", "imputed"): impute(*args),
        }
    joined_df = stays_df.join(
        collect_cells_by_slot(bins_df, variables), "stay_id", "left"
    )
    expected = collect_sorted(
        joined_df.selectExpr("stay_id", f"array({', '.join(sql_exprs.values())})")
    )
    specs = list(sql_exprs)
    columns = {f"c{i}": "double" for i in range(len(sql_exprs))}
    assert str(
        collect_sorted(add_stay_matrices(bins_df, stays_df, specs), "stay_id", "matrix")
    ) == str(expected)
    assert str(
        collect_sorted(build_time_grid(bins_df, stays_df, specs, columns, buckets=3))
    ) == str(
        [
            (stay_id, bin_idx, *row)
            for stay_id, matrix in expected
            for bin_idx, row in enumerate(zip(*matrix))
        ]
    )


def test_bucket_sort_size_is_under_1gb_at_default_max_stay_length(spark):
    stays_per_bucket = 1_000_000 / choose_bucket_count(spark.range(1_000_000))
    assert stays_per_bucket * 241 * 1500 < 1e9


def test_stack_bins_packs_hourly_rows_before_shuffle(spark, capsys):
    hourly_df = spark.range(600).selectExpr(
        "id % 6 AS stay_id", "id DIV 6 AS bin", "id AS pulse"
    )
    stays_df = spark.range(6).selectExpr("id AS stay_id", "99 AS max_bin")
    stacked_df = stack_bins(
        hourly_df.union(hourly_df).repartition(5), stays_df, ["pulse"], "matrix"
    )
    stacked_df.explain()
    assert not re.search(r"collect_list\(row", capsys.readouterr().out)
    assert collect_sorted(stacked_df, "stay_id", "matrix") == [
        (i, [[*range(i, 600, 6)]]) for i in range(6)
    ]
