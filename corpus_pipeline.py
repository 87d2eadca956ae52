"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns, including extra ones, and empty input produces empty
output. Texts are never truncated. Unless a stage says otherwise, duplicate rows and rows with a
null id are treated as regular documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when

from staygrid.llm.columns import restore_columns, stash_columns
from staygrid.llm.jaccard_join import jaccard_join, keep_one_per_component
from staygrid.llm.language import fit_language_model, identify_language
from staygrid.llm.line_dedup import drop_boilerplate
from staygrid.llm.mixing import mix_sources, compute_temperature_weights
from staygrid.llm.packing import explode_pieces
from staygrid.llm.queries import (
    read_table,
    build_training_sequences,
    configure_arrow_batch_size,
)
from staygrid.storage.scratch import save_step

MIN_LANGUAGE_SCORE = 0.65

# At least half of a text must match its predicted language.
MIN_FAMILIARITY_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low-confidence or unseen language, and fill in missing labels.

    The model is fitted on the labelled input documents. Texts that are null or contain no letters
    are always dropped; if there are no labels to train on, nothing else is. A tie between
    languages scores at most 0.5, so tied texts are also dropped.
    """
    configure_arrow_batch_size(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predicted = identify_language(stash_columns(docs, text=col("text")), model)
    high_confidence = predicted.filter(col("score") >= MIN_LANGUAGE_SCORE)
    valid_docs = high_confidence.filter(col("familiarity") >= MIN_FAMILIARITY_SCORE)
    return restore_columns(valid_docs, lang=coalesce("input.lang", "lang_pred"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute n_chars.

    Documents containing only boilerplate are dropped. Those with a null text or source pass through
    unchanged. A group of exact or near duplicates counts as one page regardless of its size, so the
    next stage has an intact copy to keep. Lines exactly at the threshold ratio are kept.
    """
    pages = stash_columns(
        docs, doc_id=col("doc_id"), site=col("source"), text=col("text")
    )
    cleaned = drop_boilerplate(
        pages, "site", copies_once=True, echoes=_find_near_duplicate_ids(pages)
    )
    is_unchanged = col("n_dropped_lines") == 0
    n_chars = when(is_unchanged, col("input.n_chars")).otherwise(length("text"))
    valid_docs = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return restore_columns(valid_docs, text=col("text"), n_chars=n_chars)


def _find_near_duplicate_ids(pages: DataFrame) -> DataFrame:
    """Return (doc_id, site) for near duplicates, excluding the smallest id per site and group.

    Only pages that would lose a line to boilerplate removal are compared.
    """
    originals = pages.selectExpr("doc_id", "site", "text", "text AS whole")
    affected = drop_boilerplate(originals, "site", copies_once=True).filter(
        "n_dropped_lines > 0"
    )
    candidates = save_step(affected.selectExpr("doc_id", "site", "whole AS text"))
    components = jaccard_join(candidates, count_links=False)
    members = save_step(candidates.drop("text").join(components, "doc_id"))
    min_ids = members.groupBy("site", "component_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    return save_step(
        members.join(min_ids, ["doc_id", "site"], "left_anti").select("doc_id", "site")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest doc_id per group.

    Documents with no words or a null id are never grouped and are always kept.
    """
    return keep_one_per_component(docs, jaccard_join(docs, count_links=False))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and interleave the sources, weighting each by the square root of its size.

    No document is repeated. Documents with a null source are treated as a separate source. Ordering
    ties between sources are broken by descending weight, then by name.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and position in a packed sequence.

    Sequence ids follow the order of the saved mixture. Null text is treated as empty. When several
    sequences fit a chunk equally well, the tie is broken in FIFO order.
    """
    return explode_pieces(build_training_sequences(docs, in_file_order=True))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs
