"""Near-duplicate embedding detection using lattice hashing, verified by cosine similarity.

1. Exact duplicates are removed, and the `lattice` hash is fitted to the number and distribution of
   the remaining vectors.
2. Each vector is decoded once to get its cell in every hash table, the neighbouring cells to probe,
   and a `parity_sketch`.
3. Bloom filters drop cells without collisions before the shuffle.
4. Probes are joined to cells. A vector is sent to another block only if that block has a similar
   sketch, so a cell full of unrelated vectors does not cause any of them to be shuffled.
5. `links` co-locates the remaining candidates, which are verified by cosine similarity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from staygrid.llm.arrays import from_list_array, lookup_indices, to_list_array
from staygrid.llm.columns import all_finite
from staygrid.llm.lattice import LatticeHash, cosine_to_euclidean
from staygrid.llm.links import BLOCK_WEIGHT, Matcher, link_items
from staygrid.llm.parity_sketch import ParitySketch, close, sketches_are_close
from staygrid.operators.bloom import BloomFilter
from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step

MIN_COSINE = 0.95
SAMPLE_SIZE = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    hashing: LatticeHash | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_weight: int = BLOCK_WEIGHT,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Cluster near-duplicate vectors and return one (id, n_links, component_id, kept) row for each.

    Two vectors are linked if `hashing` pairs them, their sketches are close and their
    double-precision cosine similarity is at least `min_cosine`. Identical vectors are always linked.
    `n_links` counts directly linked vectors, `component_id` is the smallest id in the connected
    component, and only that vector is marked `kept`. If omitted, `hashing` is fitted on
    `sample_size` vectors; all vectors are still indexed.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Shorter vectors are zero-padded. Rows with a null id and extra columns are ignored. Rows that
    share an id are deduplicated to their greatest valid vector. Empty input produces no rows. A
    very long vector is not truncated, and its whole batch is padded to its length.
    """
    vector = col(vector_col)
    is_valid = all_finite(vector) & exists(vector, lambda x: x != 0)
    vectors_by_id = save_step(
        vectors.filter(col(id_col).isNotNull())
        .groupBy(col(id_col).cast("long").alias("id"))
        .agg(F.max(when(is_valid, vector)).alias("body"))
    )
    distinct_vectors = save_step(
        vectors_by_id.filter("body IS NOT NULL")
        .groupBy("body")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    n_vectors = distinct_vectors.count()
    if hashing is None:
        sample = distinct_vectors.orderBy(xxhash64("id")).limit(sample_size).toArrow()
        hashing = LatticeHash.fitted(
            _to_unit_vectors(sample["body"]), n_vectors, min_cosine
        )
    hashed_vectors = save_step(
        _with_hash_codes(
            distinct_vectors, hashing, ParitySketch(cosine_to_euclidean(min_cosine))
        )
    )
    collision_filter = _build_collision_filter(
        hashed_vectors, n_vectors * hashing.tables
    )
    matcher = Matcher(
        filed=col("cells"),
        sought=concat("cells", "probes"),
        match=partial(_verify_candidate_pairs, hashing=hashing, min_cosine=min_cosine),
        visits=partial(_find_candidate_blocks, meeting=collision_filter),
    )
    linked = link_items(
        save_step(_with_anchors(hashed_vectors, collision_filter)),
        matcher,
        block_weight,
    )
    links_by_vector = (
        distinct_vectors.join(linked, "id", "left")
        .select(
            "body",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
        .filter("n_links > 0")
    )
    component_id = coalesce("component_id", "id")
    return salted_join(vectors_by_id, links_by_vector, "body", "id", "left").select(
        col("id").alias(id_col),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _with_hash_codes(
    vectors: DataFrame, hashing: LatticeHash, sketcher: ParitySketch
) -> DataFrame:
    """Add the `cells`, `probes` and `sketch` arrays. The first two are ordered by hash table."""

    @arrow_udf("cells array<long>, probes array<long>, sketch array<long>")
    def compute_codes(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(embeddings)
        cell_ids = hashing.cells(unit_vectors, probing=True)
        fields = cell_ids[:, :, :1], cell_ids[:, :, 1:], sketcher.words(unit_vectors)
        row_bounds = np.arange(len(unit_vectors) + 1)
        arrays = [
            to_list_array(field.ravel(), row_bounds * np.prod(field.shape[1:]))
            for field in fields
        ]
        return pa.StructArray.from_arrays(arrays, ["cells", "probes", "sketch"])

    return vectors.withColumn("codes", compute_codes("body")).select(
        *vectors.columns, "codes.*"
    )


def _build_collision_filter(hashed_vectors: DataFrame, n_cells: int) -> BloomFilter:
    """Build a Bloom filter of cells that hold multiple vectors, or hold one and are probed by another."""
    indexed_cells, probed_cells = (
        hashed_vectors.select(explode(name).alias("cell"))
        for name in ("cells", "probes")
    )
    shared_cells = (
        indexed_cells.groupBy("cell").count().filter("count > 1").select("cell")
    )
    probe_hits = BloomFilter.of(indexed_cells, "cell", n_keys=n_cells).keep(
        probed_cells, "cell"
    )
    return BloomFilter.of(shared_cells.union(probe_hits), "cell", n_keys=n_cells)


def _explode_candidate_cells(
    vectors: DataFrame, cells: Column, meeting: BloomFilter
) -> DataFrame:
    return meeting.keep(vectors.withColumn("cell", explode(cells)), "cell")


def _with_anchors(hashed_vectors: DataFrame, meeting: BloomFilter) -> DataFrame:
    """Add `anchor`: the smallest id among the vector and its cells' similar representatives.

    A cell's representative is its lowest-id vector, and similarity is checked on sketches. Most
    near duplicates in a group get its smallest id as their anchor, while unrelated vectors get
    different anchors.
    """
    indexed_cells = _explode_candidate_cells(hashed_vectors, col("cells"), meeting)
    representatives = indexed_cells.groupBy("cell").agg(
        F.min("id").alias("anchor"), min_by("sketch", "id").alias("heads_sketch")
    )
    anchors = save_step(
        salted_join(indexed_cells, representatives, "cell", "id", estimate=True)
        .filter(
            expr("anchor < id") & sketches_are_close(col("sketch"), col("heads_sketch"))
        )
        .groupBy("id")
        .agg(F.min("anchor").alias("anchor"))
    )
    return hashed_vectors.join(anchors, "id", "left").withColumn(
        "anchor", coalesce("anchor", "id")
    )


def _find_candidate_blocks(
    homed: DataFrame, matcher: Matcher, meeting: BloomFilter
) -> DataFrame:
    """Return (id, weight, block) for each other block with a close sketch in a queried cell.

    Each cell has one row per block, so the block size bounds the list of sketches. The check
    short-circuits on the first close sketch, avoiding pairwise comparison of near duplicates here.
    """
    cell_index = (
        _explode_candidate_cells(homed, matcher.filed, meeting)
        .groupBy("cell", col("home").alias("block"))
        .agg(F.max("turn").alias("last_turn"), collect_list("sketch").alias("sketches"))
    )
    has_close_sketch = exists(
        "sketches", lambda other: sketches_are_close(col("sketch"), other)
    )
    return save_step(
        salted_join(
            _explode_candidate_cells(homed, matcher.sought, meeting),
            cell_index,
            "cell",
            "id",
            estimate=True,
        )
        .filter(expr("block != home AND turn < last_turn") & has_close_sketch)
        .select("id", "weight", "block")
        .distinct()
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the vectors and its row norms.

    Each row is scaled by a power of two so that squaring its values cannot overflow.
    """
    values, offsets = from_list_array(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(embeddings)
    return matrix / norms[:, None]


def _codes(vectors: pa.Table, name: str, *shape: int) -> np.ndarray:
    return from_list_array(vectors[name])[0].reshape(vectors.num_rows, *shape)


def _verify_candidate_pairs(
    residents: pa.Table, seekers: pa.Table, hashing: LatticeHash, min_cosine: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Match query vectors (`seekers`) to indexed vectors (`residents`) by cosine similarity.

    A pair is checked only if the query probes a cell of the indexed vector and their sketches are
    close.
    """
    combined = pa.concat_tables([residents, seekers])
    matrix, norms = _to_scaled_matrix(combined["body"])
    indexed_vectors, query_vectors = np.split(matrix, [residents.num_rows])
    indexed_norms, query_norms = np.split(norms, [residents.num_rows])
    indexed_sketches, query_sketches = np.split(
        _codes(combined, "sketch", -1), [residents.num_rows]
    )
    indexed_cells, query_cells = np.split(
        _codes(combined, "cells", hashing.tables, 1), [residents.num_rows]
    )
    probe_cells = np.dstack(
        [query_cells, _codes(seekers, "probes", hashing.tables, hashing.points)]
    )

    is_candidate = np.zeros((len(indexed_vectors), len(query_vectors)), bool)
    for table in range(hashing.tables):
        cells, cell_indices = np.unique(indexed_cells[:, table, 0], return_inverse=True)
        # The extra last row absorbs probes of cells with no indexed vector (lookup index -1).
        is_probed = np.zeros((len(cells) + 1, len(query_vectors)), bool)
        is_probed[
            lookup_indices(probe_cells[:, table], cells),
            np.arange(len(query_vectors))[:, None],
        ] = True
        is_candidate |= is_probed[cell_indices]

    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i])
        candidates = candidates[close(indexed_sketches[i], query_sketches[candidates])]
        cosines = (
            query_vectors[candidates]
            @ indexed_vectors[i]
            / (query_norms[candidates] * indexed_norms[i])
        )
        yield i, candidates[cosines >= min_cosine]
