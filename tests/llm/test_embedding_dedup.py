import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from staygrid.llm import links
from staygrid.llm.embedding_dedup import find_near_duplicate_vectors
from staygrid.llm.lattice import (
    NEIGHBOUR_OFFSETS,
    LatticeHash,
    cosine_to_euclidean,
    nearest_point,
)
from staygrid.llm.parity_sketch import ParitySketch, close, sketches_are_close
from tests.llm.support import EMBEDDINGS_SCHEMA, summarize_components
from tests.support import frame, collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, unit_vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_correlated_vectors(rng, n_vectors):
    """Generate unit vectors with pairwise cosine similarity of about 0.75."""
    return rotate_to_cosine(rng, unit(np.ones((n_vectors, 64))), 0.75**0.5)


def brute_force_components(vectors):
    pairs = np.argwhere(np.triu(unit(vectors) @ unit(vectors).T >= 0.95, 1))
    return summarize_components(range(len(vectors)), pairs.tolist())


def summary(spark, vectors, **kwargs):
    vectors_df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    result_df = find_near_duplicate_vectors(vectors_df, **kwargs)
    return {row.vec_id: (row.component_id, row.n_links) for row in result_df.collect()}


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_point(points)
    assert NEIGHBOUR_OFFSETS.shape == (240, 8) and np.all(
        (NEIGHBOUR_OFFSETS**2).sum(axis=1) == 2
    )
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        (nearest - nearest[:, :1]) % 1 == 0
    )
    assert np.all(2 * nearest % 1 == 0)
    # No neighbour is closer: the point lies within all 240 facets of the Voronoi cell.
    assert np.all((points - nearest) @ NEIGHBOUR_OFFSETS.T <= 1)


@pytest.mark.parametrize("dimensions", [16, 64, 384])
def test_multi_probe_improves_recall_at_threshold(dimensions):
    rng = np.random.default_rng(1)
    unit_vectors = unit(rng.normal(size=(1000, dimensions)))
    query_cells = LatticeHash().cells(unit_vectors, probing=True)

    def collision_rate(cosine, probes=slice(None)):
        index_cells = LatticeHash().cells(rotate_to_cosine(rng, unit_vectors, cosine))
        return (query_cells[:, :, probes] == index_cells).any(axis=(1, 2)).mean()

    assert collision_rate(0.95) > 0.95 > collision_rate(0.95, probes=slice(1))
    assert collision_rate(0.98) == 1 and collision_rate(0.0) < 0.005


@pytest.mark.parametrize(
    "n_vectors, cosine", [(10**3, 0.95), (10**6, 0.95), (10**5, 0.9)]
)
def test_fitted_hash_maintains_recall_across_sizes_and_thresholds(n_vectors, cosine):
    rng = np.random.default_rng(4)
    unit_vectors = random_correlated_vectors(rng, 1000)
    lsh = LatticeHash.fitted(unit_vectors[:512], n_vectors, cosine)
    query_cells = lsh.cells(unit_vectors, probing=True)
    index_cells = lsh.cells(rotate_to_cosine(rng, unit_vectors, cosine))
    assert (query_cells == index_cells).any(axis=(1, 2)).mean() > 0.95


def test_fitted_hash_refines_cells_only_for_correlated_vectors():
    rng = np.random.default_rng(5)
    isotropic = unit(rng.normal(size=(512, 64)))
    correlated = random_correlated_vectors(rng, 2000)

    def count_pairs_per_table(lsh):
        cell_sizes = np.unique(lsh.cells(correlated), return_counts=True)[1]
        return cell_sizes @ (cell_sizes - 1) / lsh.tables

    assert LatticeHash.fitted(isotropic, 10**6, 0.95) == LatticeHash()
    assert LatticeHash.fitted(isotropic[:0], 0, 0.95) == LatticeHash()
    refined_lsh = LatticeHash.fitted(correlated[:512], 10**6, 0.95)
    assert (
        count_pairs_per_table(refined_lsh) < count_pairs_per_table(LatticeHash()) / 30
    )


def test_sketch_filter_accepts_only_similar_pairs_and_matches_in_spark(spark):
    rng = np.random.default_rng(6)
    unit_vectors = random_correlated_vectors(rng, 2000)
    sketch = ParitySketch(cosine_to_euclidean(0.95)).words
    base_sketches, (near, borderline, far) = sketch(unit_vectors), (
        rotate_to_cosine(rng, unit_vectors, c) for c in (0.95, 0.91, 0.8)
    )
    assert (
        close(base_sketches, sketch(near)).mean() > 0.99
        and not close(base_sketches, sketch(far)).any()
    )

    rows = list(zip(range(2000), base_sketches.tolist(), sketch(borderline).tolist()))
    pairs_df = frame(spark, "n long, one array<long>, other array<long>", rows)
    actual = collect_sorted(
        pairs_df.select("n", sketches_are_close(col("one"), col("other")))
    )
    assert actual == list(enumerate(close(base_sketches, sketch(borderline))))
    assert 0.2 < np.mean([is_close for _, is_close in actual]) < 0.8


def test_correlated_non_duplicates_avoid_cross_block_probes(spark, monkeypatch):
    rng = np.random.default_rng(7)
    probe_counts = []
    original_meet = links._meet
    unit_vectors = random_correlated_vectors(rng, 3000)
    vectors = np.concatenate(
        [unit_vectors, rotate_to_cosine(rng, unit_vectors[:200], 0.9501)]
    )

    def record_probe_count(blocked_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_meet(blocked_df, probes_df, *args)

    monkeypatch.setattr(links, "_meet", record_probe_count)
    actual = summary(spark, vectors, block_weight=30_000)
    expected = brute_force_components(vectors)
    assert all(actual[n] in (expected[n], (n, 0)) for n in expected)
    assert np.mean([actual[n] == expected[n] for n in range(200)]) > 0.95
    assert probe_counts[0] < 250


def test_dense_cluster_matches_brute_force_across_many_blocks(spark, hot_keys):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(200, 64)))
    cluster = rotate_to_cosine(rng, np.repeat(base_vectors[:1], 120, axis=0), 0.995)
    vectors = np.concatenate(
        [
            base_vectors,
            cluster,
            cluster[[0] * 40],
            7 * rotate_to_cosine(rng, base_vectors[1:50], 0.99),
        ]
    )
    vectors = rng.permutation(
        np.concatenate([vectors, rotate_to_cosine(rng, base_vectors[50:99], 0.9499)])
    )
    assert summary(spark, vectors, block_weight=4000) == brute_force_components(vectors)


def test_near_threshold_matches_have_full_precision_and_high_recall_independent_of_block_size(
    spark,
):
    rng = np.random.default_rng(3)
    unit_vectors = unit(rng.normal(size=(400, 64)))
    vectors = np.concatenate(
        [unit_vectors, rotate_to_cosine(rng, unit_vectors, 0.9501)]
    )
    actual = summary(spark, vectors)
    expected = brute_force_components(vectors)
    assert all(actual[n] in (expected[n], (n, 0)) for n in expected)
    assert np.mean([actual[n] == expected[n] for n in expected]) > 0.95
    assert summary(spark, vectors, block_weight=20_000) == actual


def test_handles_edge_cases_and_conflicting_column_names(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    valid = [[1.0, 0.0], [1.0, -0.0], [1e300], [1e-300, 0.0, 0.0], [-1.0, 0.0]]
    rows = [
        *enumerate(invalid),
        *enumerate(valid, 20),
        (20, valid[0]),
        (None, valid[0]),
    ]
    vectors_df = frame(spark, VECTORS_SCHEMA, rows).withColumns(
        {"body": lit(1), "kept": lit("old")}
    )
    assert collect_sorted(
        find_near_duplicate_vectors(vectors_df, block_weight=100)
    ) == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 3, 20, n == 20) for n in range(20, 24)),
        (24, 0, 24, True),
    ]
    assert find_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_threshold_is_inclusive_and_long_vectors_are_not_truncated(spark):
    # The first two vectors have norm 20 and dot product 380, so their cosine similarity is 0.95.
    vectors = [[20.0], [19.0, 6.0, 1.0, 1.0, 1.0], [20.0, *[0.0] * 20_000, 20.0]]
    result_df = find_near_duplicate_vectors(
        frame(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors)))
    )
    assert collect_sorted(result_df, "vec_id", "n_links") == [(0, 1), (1, 1), (2, 0)]
