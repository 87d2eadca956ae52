"""Build one labelled feature vector per stay and task from the observation window.

A task observes at most a day or two of a stay, so features are built directly from the binned
readings in that window rather than sliced from the full 200-column tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct

from staygrid.config import TaskSpec
from staygrid.functions.constants import constant
from staygrid.functions.series import flatten_window
from staygrid.operators.grid import choose_bucket_count
from staygrid.plans.features import add_feature_matrices, truncate_stays
from staygrid.sources.adapter import Adapter


def build_design_matrix(
    source: Adapter,
    stats_df: DataFrame,
    labels_df: DataFrame,
    tasks: Sequence[TaskSpec],
) -> DataFrame:
    """Add `features` to `labels_df`. Each stay's matrix is built once and shared by its tasks."""
    label_cols = [name for name in labels_df.columns if name != "stay_id"]
    stay_tasks_df = labels_df.groupBy("stay_id").agg(
        collect_list(struct(*label_cols)).alias("tasks")
    )
    stays_df = (
        source.stays().select("stay_id", "max_bin").join(stay_tasks_df, "stay_id")
    )
    window_lengths = {task.name: task.observed for task in tasks}
    stays_df = truncate_stays(stays_df, max(window_lengths.values()))
    # Spark would size partitions from the compressed input, which is far smaller than the vectors.
    n_buckets = choose_bucket_count(source.stays())
    matrices_df = add_feature_matrices(
        source, source.bins(), stats_df, stays_df, source.intervals(), n_buckets
    )
    length = constant(window_lengths, "map<string, int>")[col("task")]
    return matrices_df.select("stay_id", "matrix", inline("tasks")).select(
        *labels_df.columns, flatten_window(col("matrix"), length).alias("features")
    )
