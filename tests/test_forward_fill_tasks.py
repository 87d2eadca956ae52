"""Tests that the partition count for the forward fill sort scales with input size."""

from staygrid.operators.cleaning import forward_fill
from staygrid.storage import sizes
from tests.support import collect_sorted


def test_forward_fill_partitions_scale_with_input_size(spark, monkeypatch):
    n_stays = 2 * spark.sparkContext.defaultParallelism
    stays_df = spark.range(n_stays).selectExpr("id AS stay_id", "3 AS max_bin")
    bins_df = spark.range(2 * n_stays).selectExpr(
        "id DIV 2 AS stay_id",
        "int(id % 2 * 2) AS bin",
        "'pulse' AS variable",
        "double(id) AS mean",
    )
    monkeypatch.setattr(
        sizes, "STORED_BYTES_PER_TASK", sizes.estimate_input_bytes(bins_df) // n_stays
    )
    filled_df = forward_fill(bins_df, stays_df)
    assert filled_df.rdd.getNumPartitions() == n_stays
    assert collect_sorted(filled_df, "stay_id", "bin", "value", "bins_since") == [
        (stay_id, bin_idx, 2 * stay_id + bin_idx // 2, bin_idx % 2)
        for stay_id in range(n_stays)
        for bin_idx in range(4)
    ]
