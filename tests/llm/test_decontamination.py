"""Tests for benchmark decontamination. All texts and benchmark items are synthetic."""

import random
import re
from itertools import groupby

import pytest

from staygrid.llm import decontamination
from staygrid.llm.decontamination import drop_contaminated, find_contamination
from staygrid.operators import bloom
from tests.llm.support import random_text
from tests.support import frame, collect_sorted

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(docs, items, window_size=10):
    window_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            window_index.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for length in set(map(len, window_index)):
            for start in range(len(words) - length + 1):
                if item_ids := window_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(words), spans, len(hit_positions), sorted(
            matched_ids - {None}
        )


def collect_contamination(spark, docs, items, **kwargs):
    docs_df = frame(spark, DOCS, docs).repartition(3)
    return collect_sorted(
        find_contamination(docs_df, frame(spark, ITEMS, items), **kwargs)
    )


@pytest.mark.parametrize(
    "window, gram, shortest", [(10, 5, 10), (10, 5, 1), (6, 1, 3), (4, 4, 2)]
)
def test_finds_all_matching_windows_in_repetitive_text(
    spark, hot_keys, window, gram, shortest
):
    rng = random.Random(window + shortest)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "B", "c", "d"], [8, 8, 3, 1], k=n_words))

    items = [(n, generate_text(rng.randint(shortest + 1, 16))) for n in range(25)] + [
        (25, "d " * shortest)
    ]
    docs = [(n, generate_text(rng.randint(0, 80))) for n in range(150)]
    expected = list(brute_force_contamination(docs, items, window))
    assert any(0 < n_hit < n_words for _, n_words, _, n_hit, _ in expected)
    assert (
        collect_contamination(spark, docs, items, window_words=window, gram_words=gram)
        == expected
    )


def test_match_requires_ten_consecutive_words(spark):
    docs = [
        (1, "Zero: ONE, two-three_four\nfive six (seven) eight nine ten. Other"),
        (2, "two three four five six seven eight nine ten other"),
        (3, f"{PASSAGE} {PASSAGE} gap {PASSAGE}"),
    ]
    assert collect_contamination(spark, docs, [(7, PASSAGE)]) == [
        (1, 12, [(1, 11)], 10, [7]),
        (2, 10, [], 0, []),
        (3, 37, [(0, 24), (25, 37)], 36, [7]),
    ]


def test_handles_edge_cases_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    long_text = random_text(random.Random(1), 100_000)
    docs = [
        (None, PASSAGE),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "É é"),
        (4, "É é"),
        (4, "é"),
    ]
    docs += [(5, f"{long_text} {PASSAGE}"), (6, "x " * 50_000)]
    items = [
        (None, PASSAGE),
        (1, None),
        (2, " "),
        (3, "É"),
        (3, "É"),
        (4, long_text[-9000:]),
    ]
    items += [(5, "x " * 11)]
    actual = collect_contamination(spark, docs, items)
    assert len(actual) == len(docs) and all(
        row in actual for row in brute_force_contamination(docs, items)
    )


def test_handles_empty_tables(spark):
    assert collect_contamination(spark, [], [(1, PASSAGE)]) == []
    assert collect_contamination(spark, [(1, PASSAGE)], []) == [(1, 12, [], 0, [])]


def test_drop_contaminated_preserves_columns_with_conflicting_names(spark):
    rows = [
        ("w", 1, PASSAGE, 5, 5),
        ("w", 2, PASSAGE + " more" * 50, 5, 5),
        ("w", 3, "no", 5, 5),
    ]
    docs_df = frame(
        spark, "words string, doc_id long, text string, n_hit int, row int", rows
    )
    contamination_df = find_contamination(
        docs_df, frame(spark, f"{ITEMS}, k int", [(1, PASSAGE, 0)])
    )
    assert collect_sorted(drop_contaminated(docs_df, contamination_df)) == rows[2:]
    assert (
        collect_sorted(drop_contaminated(docs_df, contamination_df, max_share=0.5))
        == rows[1:]
    )


def test_plans_avoid_python_udfs_and_clean_text_materializes_one_row(
    spark, monkeypatch, capsys
):
    saved_dfs = []
    original_save_step = decontamination.save_step

    def explain_and_save(df):
        df.explain()
        saved_dfs.append(original_save_step(df))
        return saved_dfs[-1]

    monkeypatch.setattr(decontamination, "save_step", explain_and_save)
    docs_df = frame(spark, DOCS, [(1, random_text(random.Random(2), 5000))])
    find_contamination(docs_df, frame(spark, ITEMS, [(1, PASSAGE)])).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert [df.count() for df in saved_dfs if "context" in df.columns] == [1]
