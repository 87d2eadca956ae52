import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from staygrid.llm import tokens
from staygrid.llm.packing import Piece, pack_best_fit, explode_pieces, pack_sequences
from tests.llm.support import random_text, tokenizer_file
from tests.support import frame, collect_sorted

TEXTS_SCHEMA = "doc_id long, text string"

# Synthetic fragments that exercise interactions between normalization, case and word boundaries.
FRAGMENTS = [*"aJΣİÉéßÿ'1._<\0 \t\n\x0b\x1c\x85\xa0\u0301\u030c\u2003😀"]
FRAGMENTS += ["'s", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", "the", " The", " a. "]


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def word_encoder(word_tokenizer):
    return tokens.WordEncoder(word_tokenizer.to_str())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def reference_encode(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_word_encoder_matches_reference_tokenizer(word_tokenizer, word_encoder, texts):
    assert encode_texts(word_encoder, texts) == reference_encode(word_tokenizer, texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        tokens.WordEncoder(
            Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).to_str()
        )


def test_word_cache_eviction_does_not_change_token_ids(
    word_tokenizer, word_encoder, monkeypatch
):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 500)
    rng = random.Random(11)
    for texts in ([random_text(rng, rng.randint(1, 30))] for _ in range(20)):
        assert encode_texts(word_encoder, texts) == reference_encode(
            word_tokenizer, texts
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    closed_loads, open_loads = [], []
    for length in lengths:
        candidate_loads = [load for load in open_loads if load + length <= 12]
        if candidate_loads:
            open_loads.remove(max(candidate_loads))
        elif length < 12 and len(open_loads) == max_open_bins:
            closed_loads.append(max(open_loads))
            open_loads.remove(closed_loads[-1])
        load = max(candidate_loads, default=0) + length
        (closed_loads if load == 12 else open_loads).append(load)

    pieces = [Piece(n, 0, 0, length, b"") for n, length in enumerate(lengths)]
    bins = list(pack_best_fit(pieces, 12, max_open_bins))
    assert sorted(piece for bin_pieces in bins for piece in bin_pieces) == pieces
    loads = [sum(piece.length for piece in bin_pieces) for bin_pieces in bins]
    assert loads == closed_loads + sorted(open_loads, reverse=True)


def test_best_fit_breaks_ties_in_fifo_order():
    pieces = [
        Piece(n, 0, 0, length, b"") for n, length in enumerate([7, 7, 7, 5, 8, 8])
    ]
    ids_per_bin = [
        [piece.id for piece in bin_pieces]
        for bin_pieces in pack_best_fit(pieces, 12, open_bins=3)
    ]
    assert ids_per_bin == [[0, 3], [4], [5], [1], [2]]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_can_be_reconstructed_from_packed_sequences(spark, name, by_word):
    rng = random.Random(12)
    texts = [None, "", "a" + " a" * 62, "a" + " a" * 63, random_text(rng, 20_000)]
    texts += [random_text(rng, rng.randint(1, 30), "bb") for _ in range(300)]
    docs_df = frame(spark, TEXTS_SCHEMA, list(enumerate(texts))).repartition(3)
    sequences_df = pack_sequences(
        docs_df, tokenizer_file(name), 1, capacity=64, by_word=by_word
    ).cache()

    actual = []
    for sequence in sequences_df.collect():
        ids, expected_offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for doc_id, piece, start, length, offset in sequence.pieces:
            assert offset == expected_offset
            actual.append((doc_id, piece, start, ids[offset : offset + length]))
            expected_offset += length
        assert expected_offset == len(ids) <= 64
    reference_ids = reference_encode(Tokenizer.from_file(tokenizer_file(name)), texts)
    expected = [
        (doc_id, start // 64, start, [*ids, 1][start : start + 64])
        for doc_id, ids in enumerate(reference_ids)
        for start in range(0, len(ids) + 1, 64)
    ]
    assert sorted(actual) == expected
    assert sequences_df.select("sequence_id").distinct().count() == sequences_df.count()
    expected_exploded = [
        (*piece[:2], np.array(piece[3], "<u4").tobytes()) for piece in expected
    ]
    assert (
        collect_sorted(explode_pieces(sequences_df), "doc_id", "piece", "token_ids")
        == expected_exploded
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = frame(spark, TEXTS_SCHEMA, [(None, "a"), (1, "a"), (1, "a")]).withColumn(
        "id", lit("x")
    )

    def pack_and_explode(df):
        return explode_pieces(
            pack_sequences(df.coalesce(1), tokenizer_file("word_bpe_49k.json"), 1)
        )

    actual = collect_sorted(pack_and_explode(docs_df), "doc_id", "length", "offset")
    assert actual == [(None, 2, 0), (1, 2, 2), (1, 2, 4)]
    assert pack_and_explode(docs_df.limit(0)).isEmpty()
