"""Exact Jaccard similarity self-join of documents over word shingles, using prefix trees.

1. Exact duplicates are collapsed into one text.
2. `shingle_order` sorts each text's shingles by ascending frequency. Most texts have so many unique
   shingles that they are pruned here.
3. Prefix filtering: two similar sets must share one of their first few (rarest) shingles. `links`
   uses these as blocking keys to co-locate candidates in the same task.
4. In each task, `set_trie` indexes a block's sets in a prefix tree and probes it with all their
   candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    to_json,
    xxhash64,
)

from staygrid.llm.arrays import from_list_array
from staygrid.llm.columns import restore_columns, fingerprint, stash_columns
from staygrid.llm.links import BLOCK_WEIGHT, Matcher, group_items, link_items
from staygrid.llm.set_trie import SetTrie
from staygrid.llm.shingle_order import estimate_block_count, build_ordered_shingle_sets
from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Broadcast up to this many ids to avoid shuffling the texts when dropping duplicates.
MAX_BROADCAST_IDS = 4_000_000


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Find near-duplicates and return one row (id, n_shingles, component_id, n_links) per document.

    Each document is a set of `width`-word shingles, compared by hashes of at least 58 bits. Words
    are split on ASCII whitespace, and A-Z are lowercased. A shorter text is a single shingle. Two
    documents are linked if 100 * intersection >= percent * union. `n_links` counts directly linked
    documents, and `component_id` is the smallest id in the document's connected component.

    Counting links compares all pairs within a near-duplicate cluster. With `count_links=False`,
    `n_links` is omitted and the same components are found in time linear in the cluster size.

    Null texts and texts without words have an empty set and no links. Rows with a null id and all
    other columns are ignored. Rows that share an id are one document; if their texts differ, the
    one with the greatest SHA-256 is used. Texts are never truncated. Empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be at least 1, and the percentage from 1 to 100"
        )
    text = coalesce(text_col, lit("")).cast("binary")
    hashed_docs = docs.select(
        col(id_col).cast("long").alias("id"),
        text.alias("text"),
        fingerprint(text).alias("content"),
    ).filter("id IS NOT NULL")
    doc_fingerprints = save_step(
        hashed_docs.groupBy("id").agg(
            F.max("content").alias("content"), F.max(length("text")).alias("n_bytes")
        )
    )
    n_blocks = max(
        estimate_block_count(doc_fingerprints.agg(F.sum("n_bytes")).first()[0] or 0),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    unique_texts = _deduplicate_texts(hashed_docs, doc_fingerprints, n_blocks)
    shingle_sets = save_step(
        build_ordered_shingle_sets(unique_texts, n_blocks, width, percent)
    )

    min_overlap = F.expr(f"({percent} * n_shingles + 99) div 100")
    prefix = F.slice("body", 1, (array_size("body") - min_overlap + 1).cast("int"))
    matcher = Matcher(prefix, prefix, partial(_find_similar_sets, percent=percent))
    join_fn = link_items if count_links else group_items
    linked = join_fn(
        shingle_sets.filter("size(body) > 0").drop("content"), matcher, block_weight
    )

    by_content = shingle_sets.drop("body", "anchor").join(linked, "id", "left")
    output_exprs = {
        "component_id": "if(n_shingles > 0, nvl(component_id, first_id), id)"
    }
    if count_links:
        output_exprs["n_links"] = "if(n_shingles > 0, nvl(n_links, 0) + copies - 1, 0)"
    return (
        salted_join(
            doc_fingerprints,
            by_content.withColumnRenamed("id", "first_id"),
            "content",
            "id",
        )
        .withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
        .select(col("id").alias(id_col), "n_shingles", *output_exprs)
    )


def keep_one_per_component(
    docs: DataFrame, components: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each component returned by `jaccard_join`.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    stashed_docs = stash_columns(docs, id=col(id_col).cast("long"))
    id_counts = stashed_docs.groupBy("id").agg(count("*").alias("n_rows"))
    duplicate_ids = save_step(
        components.select(col(id_col).alias("id"), "component_id")
        .join(id_counts, "id")
        .filter("id != component_id OR n_rows > 1")
        .select("id", F.expr("id = component_id").alias("stays_once"))
    )
    if duplicate_ids.count() <= MAX_BROADCAST_IDS:
        duplicate_ids = broadcast(duplicate_ids)
    deduped = stashed_docs.join(duplicate_ids, "id", "left_anti")
    repeated_ids = duplicate_ids.filter("stays_once")
    if not repeated_ids.isEmpty():
        canonical_row = min_by("input", to_json("input")).alias("input")
        deduped = deduped.unionByName(
            stashed_docs.join(repeated_ids, "id", "left_semi")
            .groupBy("id")
            .agg(canonical_row)
        )
    return restore_columns(deduped)


def _deduplicate_texts(
    docs: DataFrame, doc_fingerprints: DataFrame, n_blocks: int
) -> DataFrame:
    """Return (block, id, content, text, copies) for each text's smallest id, partitioned by block.

    Blocks are assigned by id hash, so duplicates cannot skew a partition. Duplicate counts are
    attached with a union and a per-block aggregation, because a join would shuffle the texts again.
    """
    canonical_ids = doc_fingerprints.groupBy("content").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return (
        docs.unionByName(canonical_ids.drop("content"), allowMissingColumns=True)
        .withColumn("block", pmod(xxhash64("id"), n_blocks).cast("int"))
        .repartition(n_blocks, "block")
        .groupBy("block", "id")
        .agg(
            F.max("content").alias("content"),
            max_by("text", "content").alias("text"),
            F.max("copies").alias("copies"),
        )
        .filter("copies IS NOT NULL")
    )


def _find_similar_sets(
    residents: pa.Table, seekers: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    trie = SetTrie(
        *from_list_array(residents["body"]), residents["n_shingles"].to_numpy()
    )
    return trie.matches(
        *from_list_array(seekers["body"]), seekers["n_shingles"].to_numpy(), percent
    )
