import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from staygrid.llm.mixing import schedule_sources, compute_temperature_weights
from staygrid.storage.scratch import save_step
from tests.llm.support import DOCUMENTS_SCHEMA, apply_random_edits, random_text
from tests.support import frame, collect_sorted


@pytest.fixture(scope="module")
def texts():
    """Return 200 clean texts, an exact and a near duplicate, a boilerplate-only text, and three without letters."""
    rng = random.Random(13)
    clean = [random_text(rng, 100, "bb" if n % 4 == 3 else "aa") for n in range(200)]
    return [
        *clean,
        clean[0],
        apply_random_edits(rng, clean[1], 1),
        "the menu",
        "12 34",
        "",
        None,
    ]


def test_each_stage_processes_previous_stage_output(spark, texts):
    rows = [
        {
            "doc_id": n,
            "text": f"the menu\n{text}" if 50 <= n < 100 else text,
            "lang": None if n == 7 else "bb" if n % 4 == 3 else "aa",
            "source": "small" if 180 <= n < 200 else "large",
        }
        for n, text in enumerate(texts)
    ]
    docs_df, results = frame(spark, DOCUMENTS_SCHEMA, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = save_step(stage(spark, docs_df, ""))
        results.append({row.doc_id: row for row in docs_df.collect()})
    lang_filtered, stripped, deduped, mixed, packed = results

    assert sorted(lang_filtered) == list(range(203)) and lang_filtered[7].lang == "bb"
    assert {n: row.text for n, row in stripped.items()} == dict(enumerate(texts[:202]))
    assert stripped[50].n_chars == len(texts[50])
    assert sorted(deduped) == list(range(200))
    assert Counter(row.source for row in mixed.values()) == {"large": 150, "small": 20}
    assert packed.keys() == mixed.keys()


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("language_id", [None, 1, 1, 4]),
        ("line_dedup", [None, 1, 1, 2, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("mix_sources", [None, 1, 1, 2, 3, 4]),
        ("best_fit_packing", [None, 1, 1, 2, 3, *[4] * 25]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, kept_ids):
    rows = [(1, "a b", "aa", "x", 3)] * 2 + [
        (None, "a b", None, "y", None),
        (2, None),
        (3, ""),
    ]
    docs_df = frame(spark, DOCUMENTS_SCHEMA, [*rows, (4, "a " * 100_000)])
    conflicting_cols = (
        "input",
        "id",
        "score",
        "site",
        "position",
        "n_dropped_lines",
        "component_id",
    )
    docs_df = docs_df.withColumns({column: lit(column) for column in conflicting_cols})
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = save_step(stage(spark, docs_df, ""))
    assert collect_sorted(result_df, "doc_id") == [(doc_id,) for doc_id in kept_ids]
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_sorted(result_df, *conflicting_cols)) == {conflicting_cols}
    assert stage(spark, docs_df.limit(0), "").isEmpty()


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(spark):
    docs_df = frame(spark, DOCUMENTS_SCHEMA, [(1, "words"), (2, "123"), (3, None)])
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


def test_language_filter_drops_scripts_unseen_in_training(spark, texts):
    # Synthetic Greek and Chinese sentences.
    unseen_script_rows = [
        (900, "η γρήγορη αλεπού πηδά πάνω από τον σκύλο"),
        (901, "我们今天去公园散步"),
    ]
    docs_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, texts[0], "aa"), (1, texts[1]), *unseen_script_rows],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert collect_sorted(filtered_df, "doc_id", "lang") == [(0, "aa"), (1, "aa")]


def test_keeps_one_copy_of_heavily_duplicated_text(spark, texts):
    rows = [
        (n, text, "aa", "site")
        for n, text in enumerate([*texts[:60], *[texts[60]] * 30])
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, frame(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, save_step(stripped_df), "")
    assert collect_sorted(deduped_df, "doc_id", "text") == list(enumerate(texts[:61]))


def test_strips_boilerplate_and_keeps_one_near_duplicate_intact(spark, texts):
    article = "\n".join(texts[50:54])
    pages = [*texts[:47], *(f"{article}\nprinted on day {day}" for day in range(3))]
    rows = [(n, f"the menu\n{text}", "aa", "site") for n, text in enumerate(pages)]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, frame(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, save_step(stripped_df), "")
    assert collect_sorted(deduped_df, "doc_id", "text") == list(enumerate(pages[:48]))


def test_sequence_ids_follow_the_schedule_across_files(spark, fixed_partitions):
    rng = random.Random(4)
    rows = [
        (n, random_text(rng, rng.randrange(900)), "aa", f"source{n % 7 // 3}")
        for n in range(400)
    ]
    docs_df = frame(spark, DOCUMENTS_SCHEMA, rows)
    mixed_df = save_step(corpus_pipeline.mix_to_target_weights(spark, docs_df, ""))
    assert len(mixed_df.inputFiles()) > 4
    packed_df = corpus_pipeline.pack_into_sequences(spark, mixed_df.coalesce(3), "")
    schedule = dict(
        collect_sorted(
            schedule_sources(docs_df, compute_temperature_weights(docs_df)),
            "doc_id",
            "position",
        )
    )
    first_doc_positions = [
        schedule[n]
        for _, n in collect_sorted(
            packed_df.filter("offset = 0"), "sequence_id", "doc_id"
        )
    ]
    assert len(first_doc_positions) > 50 and first_doc_positions == sorted(
        first_doc_positions
    )


def test_mixing_keeps_all_rows_from_long_tail_sources(spark):
    source_expr = "if(id < 100000, string(id div 5), 'large') AS source"
    docs_df = spark.range(100_400).selectExpr("id AS doc_id", source_expr)
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, "")
    source_counts = Counter(mixed_df.toArrow()["source"].to_pylist())
    assert source_counts.total() == 100_045
    assert source_counts == {"large": 45} | {str(n): 5 for n in range(20_000)}


def test_pipeline_packs_most_sample_documents(spark, corpus_dir):
    assert (
        700
        < corpus_pipeline.run(spark, corpus_dir).select("doc_id").distinct().count()
        < 930
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
