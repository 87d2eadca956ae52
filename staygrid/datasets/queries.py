"""Splits, labels and model inputs for the five benchmark tasks, from the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staygrid.config import BENCHMARK_TASKS
from staygrid.datasets import design
from staygrid.datasets.compiled import TaskData
from staygrid.datasets.labels import compute_class_balance, build_source_labels
from staygrid.datasets.tensors import pad_sequences, build_stay_tensors
from staygrid.layout import SOURCES
from staygrid.operators import sampling
from staygrid.operators.sets import union_tagged
from staygrid.plans.features import add_feature_matrices, truncate_stays
from staygrid.plans.stages import ADAPTERS
from staygrid.plans.standard import get_default_extracts
from staygrid.sources.named_tables import open_sources
from staygrid.storage.tables import write_table
from staygrid.workspace import Workspace

N_FOLDS = 5
SEQUENCE_HOURS = 48


def stay_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of each source's cohort: 70% train, 10% dev, 20% test."""
    sources = open_sources(spark, data_dir)
    return union_tagged(
        "source", {name: ADAPTERS[name](sources).split() for name in SOURCES}
    )


def task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible stays and their labels for mortality, respiratory failure and shock."""
    sources = open_sources(spark, data_dir)
    label_dfs = {
        name: build_source_labels(ADAPTERS[name](sources), BENCHMARK_TASKS)
        for name in SOURCES
    }
    return union_tagged("source", label_dfs)


def task_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for each source and task."""
    return compute_class_balance(task_labels(spark, data_dir), ["source", "task"])


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the centre's train and dev stays to five shuffled cross-validation folds per task."""
    labels_df = TaskData(Workspace.open(spark, data_dir)).labels()
    return sampling.assign_folds(sampling.add_fold_order(labels_df, ["task"]), N_FOLDS)


def balanced_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each train or dev stay is drawn in a class-balanced resample."""
    labels_df = TaskData(Workspace.open(spark, data_dir)).labels()
    sampled_df = sampling.balanced_resample(
        labels_df.filter("split <> 'test'"), ["task"]
    )
    return sampled_df.unionByName(
        labels_df.filter("split = 'test'").withColumn("draws", lit(0))
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled vector per task from each eligible centre stay's observation window."""
    task_data = TaskData(Workspace.open(spark, data_dir))
    stats_df = task_data.statistics()
    labels_df = build_source_labels(task_data.source, task_data.tasks).drop("onset_bin")
    return design.build_design_matrix(
        task_data.source, stats_df, labels_df, task_data.tasks
    )


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each centre stay's matrix to 48 hours and add a padding mask."""
    task_data = TaskData(Workspace.open(spark, data_dir))
    stats_df = task_data.statistics()
    centre = task_data.source
    stays_df = truncate_stays(
        centre.stays().select("stay_id", "max_bin"), SEQUENCE_HOURS
    )
    matrices_df = add_feature_matrices(
        centre, centre.bins(), stats_df, stays_df, centre.intervals()
    )
    return pad_sequences(matrices_df.drop("max_bin"), "matrix", SEQUENCE_HOURS)


def compile_stay_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile and write both sources' extracted tables as one labelled matrix per stay."""
    workspace = Workspace.open(spark, data_dir)
    extracts = get_default_extracts(workspace, "all")
    tensors_df = union_tagged(
        "source",
        {name: build_stay_tensors(extract) for name, extract in extracts.items()},
    )
    written_df = write_table(
        tensors_df, workspace.output / "tensors", ["source", "split"]
    )
    return written_df.select(*tensors_df.columns)
