"""Exact top-k inner product search using term-at-a-time scoring.

Queries are split into batches of bounded size. Each batch is broadcast, so the candidates are never
shuffled. A task builds an inverted index for one block of candidates at a time. For each query, it
accumulates the weighted postings of the query's terms in a dense score array and selects the top k
with `np.partition`. Results are merged across blocks within each task, then across tasks by Spark.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    col,
    desc,
    floor,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staygrid.llm.arrays import from_list_array, owners, chunk_slices
from staygrid.llm.columns import all_finite
from staygrid.operators.ranking import add_running_totals, top_k
from staygrid.storage.scratch import new_scratch_folder

# A query batch is about 32 MiB. A candidate block is sized so its scores fit in a core's cache.
BATCH_POSTINGS = 2_000_000
BLOCK_POSTINGS = 500_000

# Every task returns k rows per query, so limit the tasks per core regardless of input size.
TASKS_PER_CORE = 4

# Terms in at least this fraction of a block's rows are stored densely for faster accumulation.
_DENSITY_THRESHOLD = 0.25

_HIT_SCHEMA = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})


def quantize(
    vectors: DataFrame,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize vectors to sparse rows (id, terms, weights), with weight floor(scale * x) per index.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    levels = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    nonzero_indices = transform("levels", lambda level, index: when(level != 0, index))
    return (
        vectors.where(all_finite(col(vector_col)))
        .select(col(id_col).alias("id"), levels.alias("levels"))
        .select(
            "id",
            array_compact(nonzero_indices).alias("terms"),
            array_remove("levels", 0).alias("weights"),
        )
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_postings: int = BLOCK_POSTINGS,
    batch_postings: int = BATCH_POSTINGS,
) -> DataFrame:
    """Return the top k candidates per query by inner product, as (query_id, rank, id, score).

    Both DataFrames need an integer `id` and equal-length integer arrays `terms` (distinct) and
    `weights`; other columns are ignored. A query never matches the candidate with the same id. Ties
    are broken by ascending id. Pairs with no common term, including rows with empty or null arrays,
    score 0 and are ranked normally. Rows with a null id are dropped. If ids are duplicated, each id
    pair is returned once with its highest score. Scores are exact; a top score that overflows 64
    bits raises an error. Rows larger than a block or batch are not truncated. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    folder = new_scratch_folder(queries.sparkSession)
    batched = _assign_query_batches(_prepare_sparse_rows(queries), k, batch_postings)
    batched.write.parquet((folder / "queries").path, partitionBy="batch")
    batched = spark.read.schema(batched.schema).parquet((folder / "queries").path)
    n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    candidate_rows = _prepare_sparse_rows(candidates).coalesce(n_tasks)
    schema = from_arrow_schema(_HIT_SCHEMA)

    for batch in [
        row.batch for row in batched.select("batch").distinct().collect()
    ] or [0]:
        broadcast_queries = spark.sparkContext.broadcast(
            batched.where(col("batch") == batch).toArrow()
        )
        hits = candidate_rows.mapInArrow(
            partial(_search_partition, broadcast_queries, k, block_postings), schema
        )
        _merge(hits, k).write.parquet((folder / "hits").path, "append")
        broadcast_queries.destroy()
    # Merge again because rows with the same query id may span two batches.
    return _merge(spark.read.parquet((folder / "hits").path), k)


def _prepare_sparse_rows(df: DataFrame) -> DataFrame:
    has_arrays = col("terms").isNotNull() & col("weights").isNotNull()
    return df.where("id IS NOT NULL").select(
        col("id").cast("long"),
        when(has_arrays, col("terms").cast("array<long>")).alias("terms"),
        when(has_arrays, col("weights").cast("array<long>")).alias("weights"),
    )


def _assign_query_batches(queries: DataFrame, k: int, batch_postings: int) -> DataFrame:
    """Add a `batch` column. Postings plus hits may exceed the limit, but by less than one query."""
    sized = queries.withColumn("size", zeroifnull(array_size("terms")) + k)
    with_totals = add_running_totals(sized, [], xxhash64("id") % 4096, ["id"], ["size"])
    batch_expr = f"(running_size - size) div {batch_postings} AS batch"
    return with_totals.selectExpr(*queries.columns, batch_expr)


def _merge(hits: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        hits.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    merged = top_k(deduplicated, ["query_id"], [desc("score"), "id"], k)
    return merged.select("query_id", col("place").alias("rank"), "id", "score")


def _search_partition(
    queries: Broadcast, k: int, block_postings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top k hits per query from one partition of candidates."""
    top_hits = _HIT_SCHEMA.empty_table()
    for batch in batches:
        sizes = pc.list_value_length(batch["terms"]).fill_null(0).to_numpy() + 1
        for block in chunk_slices(sizes, block_postings):
            block_hits = _search_block(
                queries.value, pa.Table.from_batches([batch[block]]), k
            )
            top_hits = _keep_top_k(pa.concat_tables([top_hits, block_hits]), k)
    yield from top_hits.to_batches()


def _keep_top_k(hits: pa.Table, k: int) -> pa.Table:
    deduplicated = hits.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    order = [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    ranked = deduplicated.rename_columns({"score_max": "score"}).sort_by(order)
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < k
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top k hits per query row from one block of candidates."""
    if not queries.num_rows or not candidates.num_rows:
        return _HIT_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    ids, first_rows = np.unique(candidates["id"].to_numpy(), return_index=True)
    score_type = _select_score_dtype(queries, candidates)
    postings = _build_inverted_index(candidates, score_type)
    terms, offsets = from_list_array(queries["terms"])
    weights = from_list_array(queries["weights"])[0].astype(score_type)

    hits = []
    for query_id, (start, stop) in zip(queries["id"].to_numpy(), pairwise(offsets)):
        scores = np.zeros(candidates.num_rows, score_type)
        for term, weight in zip(terms[start:stop].tolist(), weights[start:stop]):
            if term in postings:
                rows, candidate_weights = postings[term]
                scores[rows] += weight * candidate_weights
        if len(ids) < len(scores):
            scores = np.maximum.reduceat(scores, first_rows)
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[ids[top_indices] != query_id][:k]
        hits.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(hits, axis=1).astype(np.int64)), schema=_HIT_SCHEMA
    )


def _select_score_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer type for all partial sums, using the Cauchy-Schwarz bound."""
    bound = 1.0
    for table in (queries, candidates):
        weights, offsets = from_list_array(table["weights"])
        bound *= (
            np.bincount(owners(offsets), np.square(weights, dtype=float)).max(initial=1)
            ** 0.5
        )
    return np.int32 if bound < 2.0**30 else np.int64 if bound < 2.0**62 else object


def _build_inverted_index(candidates: pa.Table, weight_type: type) -> dict[int, tuple]:
    """Map each term to its postings, as (row indices, weights)."""
    terms, offsets = from_list_array(candidates["terms"])
    order = np.argsort(terms, kind="stable")
    rows = owners(offsets)[order]
    weights = from_list_array(candidates["weights"])[0][order].astype(weight_type)
    unique_terms, starts = np.unique(terms[order], return_index=True)

    postings = {}
    for term, (start, stop) in zip(
        unique_terms.tolist(), pairwise([*starts, len(terms)])
    ):
        if stop - start < _DENSITY_THRESHOLD * candidates.num_rows:
            postings[term] = rows[start:stop], weights[start:stop]
        else:
            dense_weights = np.zeros(candidates.num_rows, weight_type)
            dense_weights[rows[start:stop]] = weights[start:stop]
            postings[term] = slice(None), dense_weights
    return postings


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the top indices by descending score, then ascending index, without a full sort."""
    count = min(count, len(scores))
    cutoff = np.partition(scores, -count)[-count]
    above = np.flatnonzero(scores > cutoff)
    tied = np.flatnonzero(scores == cutoff)[: count - len(above)]
    return np.concatenate([above[np.argsort(-scores[above], kind="stable")], tied])
