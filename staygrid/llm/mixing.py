"""Interleaves sources to target weights by proportionate-fair (Pfair) scheduling.

A source of weight w is a task whose block j (zero-based) is released at slot floor(j / w) and due
before slot ceil((j + 1) / w). Each slot goes to the released block with the earliest deadline. No
deadline is ever missed, so after any t slots each source's block count differs from w * t by less
than one (Baruah, Cohen, Plaxton and Varvel, 1996).

Weights are supplied as a table and handled with exact arithmetic. `pfair` assigns each block a
slot, Spark ranks the documents within each source, and the two are joined on rank.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    rint,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)

from staygrid.functions.constants import create_lookup_table
from staygrid.llm.columns import restore_columns, fingerprint, stash_columns
from staygrid.llm.pfair import schedule_turns
from staygrid.operators.ranking import add_running_totals, add_shuffled_rank
from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def compute_temperature_weights(
    docs: DataFrame, source_col: str = "source", exponent: float = 0.5, epochs: int = 1
) -> DataFrame:
    """Return each `source`, including null, with its target document count as `weight`.

    A source's share of the corpus size is proportional to its own size raised to `exponent`, which
    downweights dominant sources. Each target is capped at `epochs` times the source's size.
    """
    source_sizes = save_step(
        docs.groupBy(col(source_col).cast("string").alias("source")).count()
    )
    # Sum over the few distinct sizes so that the normaliser does not depend on the partitioning.
    size_histogram = source_sizes.groupBy("count").agg(count("*")).collect()
    total_docs = sum(size * n_sources for size, n_sources in size_histogram)
    normaliser = math.fsum(
        size**exponent * n_sources for size, n_sources in size_histogram
    )
    target_docs = rint(total_docs * F.pow("count", lit(exponent)) / normaliser).cast(
        "long"
    )
    quota = least(greatest(target_docs, lit(1)), epochs * col("count"))
    return source_sizes.select("source", quota.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: DataFrame,
    n_docs: int | None = None,
    block_docs: int = 1,
    epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each weighted source's rows once per epoch, with positions in a mixture of `n_docs`.

    `weights` has one row per `source`, with a `weight` of any numeric type and magnitude. If
    `n_docs` is omitted, weights are document counts. Each source's documents are shuffled by `seed`
    and id, repeated for `epochs` epochs, and split into blocks of `block_docs`. The added columns
    are `target_weight`, `epoch`, the `block` with its `release`, `deadline` and `slot`, the
    document's `position`, and an `in_mixture` flag. The slots of an exhausted source stay empty.
    Deadline ties are broken by greater weight, then by source sort order.

    If every source gets a whole number of blocks in the mixture, the schedule is periodic and rows
    beyond the mixture get slots in later cycles. Otherwise their slots are null.

    Null is a valid source. Sources with a missing or zero weight are excluded. Raises ValueError if
    a source has multiple weights, or a negative or non-finite one. Duplicate rows and rows with a
    null id are treated as ordinary documents. Existing columns with the output names are
    overwritten. Each document counts as one regardless of its text. Empty input returns no rows.
    """
    if block_docs < 1 or epochs < 1:
        raise ValueError("A block needs a document, and a schedule an epoch")
    valid_weights = _validate_weights(weights)
    weight_counts = valid_weights.groupBy("weight").count().collect()
    tiers = sorted(
        (
            (Fraction(weight_str), n_sources, weight_str)
            for weight_str, n_sources in weight_counts
        ),
        reverse=True,
    )
    total_weight = sum(weight * n_sources for weight, n_sources, _ in tiers)
    n_docs = math.ceil(total_weight) if n_docs is None else n_docs
    n_slots = -(-n_docs // block_docs)
    slots = schedule_turns(docs.sparkSession, [tier[:2] for tier in tiers], n_slots)
    sources = _with_tiers(
        valid_weights,
        {weight_str: weight / total_weight for weight, _, weight_str in tiers},
        n_slots,
    )

    stashed_docs = stash_columns(
        docs, name=_source_join_key(source_col), key=xxhash64(id_col)
    )
    weighted_docs = salted_join(stashed_docs, sources, "name", "key").drop("name")
    blocks = (
        add_shuffled_rank(weighted_docs, ["tier", "member"], "key", seed)
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("draw", expr("epoch * group_size + position"))
        .withColumn("block", expr(f"draw div {block_docs}"))
        .withColumn("turn", expr("nvl(block % per_cycle, block) * n_sources + member"))
    )
    cycle_start = expr(f"nvl(block div per_cycle, 0) * {n_slots}")
    schedule_cols = {
        name: cycle_start + col(name) for name in ("release", "deadline", "slot")
    }
    position = schedule_cols["slot"] * block_docs + col("draw") % block_docs
    return restore_columns(
        salted_join(save_step(blocks), slots, "turn", "draw", "left", also=["tier"]),
        **{name: col(name) for name in ("target_weight", "epoch", "block")},
        **schedule_cols,
        position=position,
        in_mixture=coalesce(position < n_docs, lit(False)),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    **schedule_kwargs,
) -> DataFrame:
    """Return the rows that `schedule_sources` selects for the mixture, in order and unchanged.

    Only row digests are scheduled. The full rows are shuffled twice: once to join with their
    positions, with exact duplicates collapsed into one row, and once to sort by position.
    """
    stashed_docs = stash_columns(docs, doc_id=col(id_col), source=col(source_col))
    stashed_docs = stashed_docs.withColumn(
        "digest", fingerprint(to_json("input", _TIMESTAMP_FORMAT_OPTIONS))
    )
    schedule = schedule_sources(
        save_step(stashed_docs.drop("input")), weights, **schedule_kwargs
    )
    positions = schedule.filter("in_mixture").select("digest", "position")
    unique_docs = stashed_docs.groupBy("digest").agg(any_value("input").alias("input"))
    return restore_columns(positions.join(unique_docs, "digest").orderBy("position"))


def _validate_weights(weights: DataFrame) -> DataFrame:
    """Validate the weights and return the sources that have a positive one.

    Each row has the source's `name`, its exact `weight` as a string, and its sorted partition id
    as `part`.
    """
    numeric_weight = col("weight").cast("double")
    per_source = weights.groupBy(_source_join_key("source").alias("name")).agg(
        count("*").alias("n_rows"), F.max("weight").alias("weight")
    )
    is_invalid = (
        (col("n_rows") > 1) | (numeric_weight < 0) | (numeric_weight >= math.inf)
    )
    if invalid_row := per_source.filter(is_invalid).first():
        raise ValueError(
            f"Source {invalid_row.name[1:]!r} needs one weight, finite and not negative"
        )
    positive_weights = per_source.filter(numeric_weight > 0).selectExpr(
        "name", "string(weight) AS weight"
    )
    sorted_weights = positive_weights.orderBy("weight", "name")
    return save_step(
        sorted_weights.withColumns({"part": spark_partition_id(), "row": lit(1)})
    )


def _with_tiers(
    weights: DataFrame, shares: dict[str, Fraction], n_slots: int
) -> DataFrame:
    """Assign each source a weight `tier` and a `member` index within that tier.

    `per_cycle` is the source's number of blocks per cycle, or null unless the schedule repeats
    every `n_slots` slots.
    """
    is_periodic = n_slots > 0 and all(
        (share * n_slots).is_integer() for share in shares.values()
    )
    tier_rows = (
        (weight, tier, float(share), int(share * n_slots) if is_periodic else None)
        for tier, (weight, share) in enumerate(shares.items())
    )
    schema = {
        "weight": "string",
        "tier": "long",
        "target_weight": "double",
        "per_cycle": "long",
    }
    return save_step(
        add_running_totals(weights, ["weight"], col("part"), ["name"], ["row"])
        .selectExpr(
            "name", "weight", "running_row - 1 AS member", "total_row AS n_sources"
        )
        .join(
            broadcast(create_lookup_table(weights.sparkSession, tier_rows, **schema)),
            "weight",
        )
        .drop("weight")
    )


def _source_join_key(source_col: str) -> Column:
    """Build a non-null join key that preserves the sort order of the sources."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))
