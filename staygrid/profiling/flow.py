"""Cohort attrition: stay counts at each study stage, from the raw table to the prediction tasks."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from staygrid.config import TaskSpec
from staygrid.datasets.labels import build_source_labels
from staygrid.functions.constants import literal_struct_array
from staygrid.functions.numbers import percent
from staygrid.operators.sampling import SPLITS
from staygrid.operators.sets import union_by_name, union_tagged
from staygrid.sources.adapter import Adapter


def population_flow(source: Adapter, tasks: Sequence[TaskSpec]) -> DataFrame:
    """Return each stage's stay count and retention relative to its `parent`, including empty stages.

    Cohort criteria apply sequentially. All splits and tasks have the cohort as their parent.
    """
    screened = source.screening()
    stages = [
        *pairwise([None, *screened]),
        *(("cohort", name) for name in (*SPLITS, *(task.name for task in tasks))),
    ]
    stage_rows = union_by_name(
        [
            union_tagged(
                "stage", {name: stays.select() for name, stays in screened.items()}
            ),
            source.split().selectExpr("split AS stage"),
            build_source_labels(source, tasks).selectExpr("task AS stage"),
        ]
    )
    count_entries = ", ".join(
        f"'{name}', count_if(stage = '{name}')" for _, name in stages
    )
    stage_count = expr("sizes[stage]")
    parent_count = expr("sizes[parent]")
    return (
        stage_rows.selectExpr(f"map({count_entries}) AS sizes")
        .select(
            "sizes",
            inline(literal_struct_array(stages, parent="string", stage="string")),
        )
        .select(
            "stage",
            "parent",
            stage_count.alias("n_stays"),
            (parent_count - stage_count).alias("n_excluded"),
            percent(stage_count, parent_count).alias("kept_pct"),
        )
    )
