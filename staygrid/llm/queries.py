"""Queries that run each corpus operator on a full table with production settings.

The data directory contains documents.parquet (doc_id, text, lang, source, n_chars), pages.parquet
(page_id, url, html), embeddings.parquet (vec_id, embedding) and benchmark.parquet (item_id, text).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from staygrid.functions.constants import create_lookup_table
from staygrid.llm.decontamination import find_contamination
from staygrid.llm.embedding_dedup import find_near_duplicate_vectors
from staygrid.llm.jaccard_join import jaccard_join
from staygrid.llm.language import fit_language_model, identify_language
from staygrid.llm.line_dedup import drop_boilerplate
from staygrid.llm.mixing import schedule_sources, compute_temperature_weights
from staygrid.llm.packing import explode_pieces, pack_sequences
from staygrid.llm.search import quantize, top_k_search
from staygrid.llm.sharding import assign_shards
from staygrid.llm.url_filter import classify_urls
from staygrid.llm.web_archive import read_index, read_records, write_packages
from staygrid.storage.scratch import save_step, new_scratch_folder

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
N_SHARDS = 16

# This tokenizer splits on whitespace and discards it, so text can be encoded word by word.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    Spark's default is 64 MiB, and each task holds several off-heap copies of a batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th vector by inner product, quantized at scale 256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    neighbors_df = top_k_search(vectors.filter("id % 50 = 0"), vectors, k=5)
    return neighbors_df.withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in URL_RULES, and whether it is allowed."""
    rules = create_lookup_table(spark, URL_RULES, verdict="string", rule="string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read the records back."""
    pages = read_table(spark, data_dir, "pages")
    records = read_records(
        read_index(write_packages(pages, new_scratch_folder(spark).path))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in more than 5%, and at least 3, of a source's documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, site_col="source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"), count_links=False)


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot, weighting each source by the square root of its size.

    The mixture ends once every source has met its quota. Later documents are not `in_mixture`.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, compute_temperature_weights(docs))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split.

    Rows with a null ID are scored but excluded from training, and their `held_out` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    flagged_df = predictions_df.withColumn("held_out", is_held_out)
    return flagged_df.select("doc_id", "held_out", "lang_pred", "score", "familiarity")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, co-locating identical texts where they fit.

    `law` names the balancing metric. An assignment depends on the other documents as well as the
    key, so `grown_shard`, the key's guaranteed shard after adding one more shard, is null.
    """
    text = coalesce("text", lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        save_step(docs), N_SHARDS, col("text_hash"), col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at a cosine threshold of 0.95 and flag which ones to keep."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = explode_pieces(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    )
    renamed_df = pieces.withColumnRenamed("token_ids", "ids_crc32")
    return renamed_df.withColumn("ids_crc32", crc32("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None, **packing_options
) -> DataFrame:
    """Pack documents with the standard tokenizer. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    configure_arrow_batch_size(docs.sparkSession)
    return pack_sequences(docs, tokenizer_path, END_ID, by_word=True, **packing_options)
