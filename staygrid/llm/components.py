"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (id, component_id) from edges (id, parent), where parent < id.

    The component_id is the smallest id in the component; that node gets no output row. Each
    iteration hooks every node to its smallest parent. Pointer jumping then replaces that hook with
    the parent's hook, halving the depth of every tree, and all other edges are rewired to the hooks
    of their endpoints. At convergence, each component is a star. See Liu and Tarjan (2019) for this
    family of algorithms.
    """
    while True:
        hooks = edges.groupBy("id").agg(
            F.min("parent").alias("hook"), count("*").alias("degree")
        )
        parent_hooks = hooks.select(
            col("id").alias("parent"), col("hook").alias("parents_hook")
        )
        joined_edges = save_step(
            salted_join(edges, parent_hooks, "parent", "id", "left")
        )
        multi_parent_ids = hooks.filter("degree > 1").select("id")
        if (
            joined_edges.filter("parents_hook IS NOT NULL")
            .select("id")
            .union(multi_parent_ids)
            .isEmpty()
        ):
            return edges.select("id", col("parent").alias("component_id"))

        src = when(col("parent") == col("hook"), col("id")).otherwise(col("hook"))
        dst = coalesce("parents_hook", "parent")
        rewired_edges = salted_join(joined_edges, hooks, "id", "parent").select(
            greatest(src, dst).alias("id"), least(src, dst).alias("parent")
        )
        edges = save_step(rewired_edges.filter("id > parent").distinct())
