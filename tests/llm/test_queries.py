"""Tests for the built-in queries, run on the sample tables with edge-case rows added."""

import zlib
from base64 import b32encode
from hashlib import sha1

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from staygrid.llm import queries
from tests.llm.support import DOCUMENTS_SCHEMA, tokenizer_file
from tests.support import assert_matches_definition, frame, collect_sorted


@pytest.fixture(scope="module")
def documents(corpus_dir):
    return (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def to_pandas_by_doc_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.url_verdicts,
        queries.archived_pages,
        queries.texts_without_boilerplate,
        queries.similar_documents,
        queries.contaminated_documents,
    ],
)
def test_queries_match_reference_sql(spark, corpus_dir, query):
    assert_matches_definition(query(spark, corpus_dir), query.__name__, corpus_dir)


def test_mixture_matches_target_weights(spark, corpus_dir, documents):
    schedule = to_pandas_by_doc_id(queries.mixture_schedule(spark, corpus_dir))
    assert schedule.index.equals(documents.index)
    mixture = (
        schedule[schedule.in_mixture].sort_values("position").fillna({"source": "none"})
    )
    assert mixture.position.tolist() == list(range(len(mixture)))
    for source, weight in mixture.groupby("source").target_weight.first().items():
        lag = (mixture.source == source).cumsum() - weight * (mixture.position + 1)
        assert lag.abs().max() < 1


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, corpus_dir, documents
):
    predictions = to_pandas_by_doc_id(queries.predicted_languages(spark, corpus_dir))
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in documents.index]
    assert predictions.held_out.tolist() == held_out
    is_correct = predictions.lang_pred == documents.lang
    assert is_correct[documents.lang.notna() & predictions.held_out].mean() > 0.97
    has_letters = [any(map(str.isalpha, text or "")) for text in documents.text]
    assert (predictions.lang_pred != "und").tolist() == has_letters
    assert predictions.score.between(0, 1).all()


def test_document_with_null_id_is_scored_but_excluded_from_training(spark, tmp_path):
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [(1, "the thing", "aa"), (None, "ein zug", "bb")]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.predicted_languages(spark, str(tmp_path))
    actual = collect_sorted(predictions_df, "doc_id", "held_out", "lang_pred")
    assert actual == [(None, None, "aa"), (1, False, "aa")]


def test_shards_are_balanced_by_byte_size(spark, corpus_dir, documents):
    shards = to_pandas_by_doc_id(queries.document_shards(spark, corpus_dir))
    encoded = [(text or "").encode() for text in documents.text]
    assert shards["size"].tolist() == [len(text) + 1 for text in encoded]
    assert shards.text_crc32.tolist() == list(map(zlib.crc32, encoded))
    loads = shards.groupby("shard")["size"].sum()
    assert len(loads) == 16 and loads.max() < 1.02 * loads.min()


def test_archived_pages_match_sequential_reference(spark, corpus_dir):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet")
    first_id_by_payload = {}
    expected = []
    for page in pages.sort_by("page_id").to_pylist():
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        digest = b32encode(sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record))
    assert collect_sorted(queries.archived_pages(spark, corpus_dir)) == expected


def test_only_injected_duplicate_embeddings_are_flagged(spark, corpus_dir):
    result_df = queries.duplicate_embeddings(spark, corpus_dir)
    assert result_df.count() == 512
    assert collect_sorted(result_df.where("n_links > 0")) == [
        (5125, 1, 5125, True),
        (5275, 1, 5125, False),
    ]


def test_packing_has_high_utilization_and_preserves_all_tokens(
    spark, corpus_dir, documents
):
    pieces = to_pandas_by_doc_id(queries.packed_pieces(spark, corpus_dir))
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    texts = documents.text.fillna("").tolist()
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    checksums = [
        zlib.crc32(doc[start : start + 4096])
        for doc in ids
        for start in range(0, len(doc), 4096)
    ]
    assert pieces.sort_values(["doc_id", "piece"]).ids_crc32.tolist() == checksums
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.97 * 4096
