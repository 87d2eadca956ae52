import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from staygrid.llm import search
from staygrid.llm.search import quantize, top_k_search
from tests.llm.support import EMBEDDINGS_SCHEMA
from tests.support import frame, collect_sorted

SPARSE_VECTORS_SCHEMA = "id long, terms array<int>, weights array<long>"


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        ranked = sorted(
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                candidate_id,
            )
            for candidate_id, *vector in candidates
            if candidate_id != query_id
        )
        hits += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("block_postings", [60, 10_000])
def test_top_k_with_ties_matches_brute_force_across_block_sizes(spark, block_postings):
    rng = random.Random(1)
    rows = []
    for vector_id in range(-20, 130):
        terms = list(
            {int(rng.paretovariate(0.6)) % 1000 for _ in range(rng.randint(0, 6))}
        )
        rows.append((vector_id, terms, [rng.choice([-2, -1, 1, 2]) for _ in terms]))
    queries_df = frame(spark, SPARSE_VECTORS_SCHEMA, rows[::3])
    candidates_df = frame(spark, SPARSE_VECTORS_SCHEMA, rows)
    hits_df = top_k_search(
        queries_df, candidates_df, 4, block_postings, batch_postings=2 * block_postings
    )
    assert collect_sorted(hits_df) == brute_force_top_k(rows[::3], rows, 4)


def test_scores_beyond_double_precision_are_exact_and_overflow_raises(spark):
    large_weight = 2**30 + 1
    vectors_df = frame(
        spark,
        SPARSE_VECTORS_SCHEMA,
        [
            (1, [0, 1], [large_weight, 1]),
            (2, [0], [large_weight]),
            (3, [0, 1], [large_weight, 1]),
        ],
    )
    assert collect_sorted(top_k_search(vectors_df.filter("id = 1"), vectors_df, 5)) == [
        (1, 1, 3, large_weight * large_weight + 1),
        (1, 2, 2, large_weight * large_weight),
    ]
    overflow_df = frame(
        spark,
        SPARSE_VECTORS_SCHEMA,
        [(1, [0], [2**40]), (2, [0], [3]), (3, [0], [2**40])],
    )
    in_range_df = overflow_df.filter("id < 3")
    assert (
        collect_sorted(top_k_search(in_range_df, in_range_df, 1), "score")
        == [(3 * 2**40,)] * 2
    )
    with pytest.raises(PythonException, match="too large"):
        top_k_search(overflow_df, overflow_df, 1).collect()


def test_handles_nulls_duplicates_empty_input_and_column_name_collisions(spark):
    rows = [(1, [0], [2]), (1, [0], [2]), (2, [0], [1]), (2, [0], [5]), (3, None, [1])]
    vectors_df = frame(spark, SPARSE_VECTORS_SCHEMA, [*rows, (None, [0], [9])])
    vectors_df = vectors_df.withColumns({"score": lit("x"), "query_block": lit("y")})
    assert collect_sorted(top_k_search(vectors_df.filter("id = 1"), vectors_df, 5)) == [
        (1, 1, 2, 10),
        (1, 2, 3, 0),
    ]
    assert top_k_search(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_k_search(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_long_vectors_are_not_truncated_and_candidates_are_not_shuffled(
    spark, monkeypatch, capsys
):
    original_merge = search._merge
    monkeypatch.setattr(
        search, "_merge", lambda hits, k: hits.explain() or original_merge(hits, k)
    )
    rows = [
        (1, range(50_000), [1] * 50_000),
        (2, range(50_000), [2] * 50_000),
        (3, [49_999], [7]),
    ]
    vectors_df = frame(spark, SPARSE_VECTORS_SCHEMA, rows)
    assert collect_sorted(
        top_k_search(vectors_df, vectors_df, 5, 100, 100)
    ) == brute_force_top_k(rows, rows, 5)
    assert "Exchange" not in capsys.readouterr().out


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, 0.001, -0.001],
        [0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantized_df = quantize(
        frame(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors))), scale=256
    )
    assert collect_sorted(quantized_df) == [
        (0, [0, 2], [128, -1]),
        (1, [], []),
        (2, [], []),
    ]
