import random
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from staygrid.llm import links, set_trie
from staygrid.llm.arrays import lengths_to_offsets
from staygrid.llm.components import connected_components
from staygrid.llm.jaccard_join import jaccard_join, keep_one_per_component
from staygrid.llm.shingles import compute_shingle_sets
from tests.llm.support import apply_random_edits, summarize_components, random_text
from tests.support import frame, collect_sorted

TEXTS_SCHEMA = "doc_id long, text string"


def reference_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components(rows, width=5, percent=75):
    shingles = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b], percent)
    ]
    return sorted(
        (n, len(shingles[n]), *summary)
        for n, summary in summarize_components(shingles, pairs).items()
    )


def make_near_duplicate_corpus():
    """Generate near-threshold duplicate clusters, a long chain of overlapping texts, and texts with a shared prefix."""
    rng = random.Random(5)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain_words = random_text(rng, 400).split()
    texts = [base] * 40 + [
        apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(80)]
    for _ in range(40):
        text = random_text(rng, rng.randint(1, 80))
        variants = [
            text,
            text.upper().replace(" ", "\t\n"),
            apply_random_edits(rng, text, 1),
        ]
        texts += variants[: rng.randint(1, 3)]
    return list(zip(rng.sample(range(-500, 5000), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.text("abAB \n\x0b\0éÉ\xa0", max_size=40), max_size=6), st.integers(1, 5)
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = compute_shingle_sets([text.encode() for text in texts], width)
    hashed = [hashes[start:stop].tolist() for start, stop in pairwise(offsets)]
    expected = [reference_shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(set(hashed[a]) & set(hashed[b])) == len(expected[a] & expected[b])


SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9)), st.integers(0, 2)), min_size=1, max_size=12
)


def find_trie_pairs(indexed_sets, probes, percent):
    """Return matching index pairs. Each set is (elements, number of additional elements unique to it)."""

    def flatten_sets(sets):
        elements = np.array(
            [x for members, _ in sets for x in sorted(members)], np.int64
        )
        sizes = np.array([len(members) + n_unique for members, n_unique in sets])
        return (
            elements,
            lengths_to_offsets([len(members) for members, _ in sets]),
            sizes,
        )

    matches = set_trie.SetTrie(*flatten_sets(indexed_sets)).matches(
        *flatten_sets(probes), percent
    )
    return sorted(
        (set_index, probe)
        for set_index, matched_probes in matches
        for probe in matched_probes
    )


@settings(deadline=None, max_examples=300)
@given(SETS_STRATEGY, SETS_STRATEGY, st.sampled_from([30, 50, 75, 100]))
def test_trie_pruning_preserves_all_similar_pairs(indexed_sets, probes, percent):
    assert find_trie_pairs(indexed_sets, probes, percent) == [
        (i, j)
        for i, (left, n_left_unique) in enumerate(indexed_sets)
        for j, (right, n_right_unique) in enumerate(probes)
        if 100 * len(left & right)
        >= percent * (len(left | right) + n_left_unique + n_right_unique)
    ]


def test_batched_probes_match_single_trie_traversal(monkeypatch):
    sets = [(set(range(start, start + 200)), 0) for start in range(0, 100, 10)]
    single_batch_pairs = find_trie_pairs(sets, sets, 75)
    monkeypatch.setattr(set_trie, "_WALK_WORDS", 100)
    assert find_trie_pairs(sets, sets, 75) == single_batch_pairs
    assert single_batch_pairs == [
        (i, j) for i in range(10) for j in range(10) if abs(i - j) <= 2
    ]


def test_dense_clusters_match_brute_force_across_many_blocks_and_tiles(spark, hot_keys):
    rows = make_near_duplicate_corpus()
    assert collect_sorted(
        jaccard_join(frame(spark, TEXTS_SCHEMA, rows), block_weight=3000)
    ) == brute_force_components(rows)


def test_disabling_link_counts_preserves_components_with_fewer_probes(
    spark, monkeypatch
):
    rows = make_near_duplicate_corpus()
    probe_counts = []
    original_meet = links._meet

    def record_probe_count(blocked_df, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return original_meet(blocked_df, probes_df, *args, **kwargs)

    monkeypatch.setattr(links, "_meet", record_probe_count)
    result_df = jaccard_join(
        frame(spark, TEXTS_SCHEMA, rows), count_links=False, block_weight=700
    )
    assert collect_sorted(result_df) == [
        row[:3] for row in brute_force_components(rows)
    ]
    assert len(probe_counts) == 2

    base = random_text(random.Random(0), 300)
    cluster_df = frame(
        spark, TEXTS_SCHEMA, [(n, f"{n // 2} {base} {n % 300}") for n in range(600)]
    )
    result_df = jaccard_join(cluster_df, count_links=False, block_weight=3000)
    assert set(collect_sorted(result_df, "component_id")) == {(0,)}
    assert sum(probe_counts[2:]) <= 600 * links.SAMPLED_BLOCKS


def test_supports_custom_shingle_width_and_threshold(spark):
    rows = make_near_duplicate_corpus()
    result_df = jaccard_join(frame(spark, TEXTS_SCHEMA, rows), width=2, percent=90)
    assert collect_sorted(result_df) == brute_force_components(
        rows, width=2, percent=90
    )


def test_uses_inclusive_threshold_and_handles_edge_cases(spark):
    long_text = random_text(random.Random(0), 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b c d e f g",
        "A b c d e f g h",
        "é",
        "É",
        long_text,
        long_text + " x",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (5, texts[5]), (None, texts[4])]
    docs_df = frame(spark, TEXTS_SCHEMA, rows).withColumns(
        {"id": lit("x"), "component_id": lit("y")}
    )
    components_df = jaccard_join(docs_df)
    assert collect_sorted(components_df) == brute_force_components(enumerate(texts))
    assert collect_sorted(components_df.filter("doc_id = 5")) == [(5, 4, 4, 1)]
    deduped_rows = collect_sorted(
        keep_one_per_component(docs_df, components_df), "doc_id", "id", "component_id"
    )
    assert deduped_rows == [(n, "x", "y") for n in (None, 0, 1, 2, 3, 4, 6, 7, 8)]


def test_handles_empty_input(spark):
    assert jaccard_join(frame(spark, TEXTS_SCHEMA, [])).isEmpty()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(100, 400), 40)
    pairs = [
        *pairwise(path),
        *((1000, leaf) for leaf in range(500, 540)),
        (2, 1),
        (2, 1),
        (3, 1),
    ]
    edges_df = frame(
        spark, "id long, parent long", [(max(pair), min(pair)) for pair in pairs]
    )
    summary = summarize_components({node for pair in pairs for node in pair}, pairs)
    expected = sorted(
        (node, root) for node, (root, _) in summary.items() if node != root
    )
    assert collect_sorted(connected_components(edges_df)) == expected
