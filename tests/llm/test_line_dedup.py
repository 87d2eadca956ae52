import random
from collections import Counter

from pyspark.sql.functions import lit

from staygrid.llm.line_dedup import drop_boilerplate
from tests.support import frame, collect_sorted

PAGES_SCHEMA = "id long, site string, text string"


def test_line_frequency_threshold_applies_per_site(spark):
    texts = ["menu\nhalf\n\none", " menu\r\nhalf\n\ntwo", "menu", "twice\ntwice\ntwice"]
    rows = [(n, "small", text) for n, text in enumerate(texts)]
    rows += [(10 + n, "large", "menu" if n < 3 else f"page {n}") for n in range(9)]
    cleaned_df = drop_boilerplate(
        frame(spark, PAGES_SCHEMA, rows), "site", ratio=0.5, min_pages=2
    )
    assert collect_sorted(cleaned_df, "id", "text", "n_lines", "n_dropped_lines")[
        :5
    ] == [
        (0, "half\n\none", 4, 1),
        (1, "half\n\ntwo", 4, 1),
        (2, "", 1, 1),
        (3, "twice\ntwice\ntwice", 3, 0),
        (10, "menu", 1, 0),
    ]


def test_skewed_site_with_heavy_boilerplate_matches_brute_force(spark, hot_keys):
    rng = random.Random(4)
    pages = [
        (
            rng.choice(["hot", "hot", f"site{rng.randrange(9)}"]),
            rng.choices(range(300), k=30),
        )
        for _ in range(300)
    ]
    pages_per_site = Counter(site for site, _ in pages)
    pages_per_line = Counter(
        (site, line) for site, lines in pages for line in set(lines)
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= 3 and 10 * n > pages_per_site[key[0]]
    }

    def build_rows(excluded):
        return [
            (
                n,
                site,
                "\n".join(str(line) for line in lines if (site, line) not in excluded),
            )
            for n, (site, lines) in enumerate(pages)
        ]

    cleaned_df = drop_boilerplate(
        frame(spark, PAGES_SCHEMA, build_rows(set())), "site", ratio=0.1
    )
    assert len(boilerplate) > 100
    assert collect_sorted(cleaned_df, "id", "site", "text") == build_rows(boilerplate)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "\n".join(map(str, range(50_000)))
    rows = [(1, "a", long_text)] * 3 + [(2, "a", None), (3, "a", ""), (4, "alone", "x")]
    pages_df = frame(spark, PAGES_SCHEMA, rows + [(None, None, "x")] * 3)
    pages_df = pages_df.withColumns(
        {"hashes": lit("kept"), "input": lit(7), "N_LINES": lit("old")}
    )
    assert collect_sorted(drop_boilerplate(pages_df, "site")) == [
        *[(None, None, "x", "kept", 7, 1, 0)] * 3,
        *[(1, "a", "", "kept", 7, 50_000, 50_000)] * 3,
        (2, "a", None, "kept", 7, 0, 0),
        (3, "a", "", "kept", 7, 1, 0),
        (4, "alone", "x", "kept", 7, 1, 0),
    ]
    assert drop_boilerplate(pages_df.limit(0), "site").isEmpty()


def test_copies_once_drops_only_boilerplate_from_duplicate_pages(spark, hot_keys):
    duplicate_rows = [
        (n, "site", "menu\nstory" if n % 2 else "story\r\n\nmenu") for n in range(100)
    ]
    unique_rows = [(100 + n, "site", f"menu\npage {n}") for n in range(3)]
    edge_case_rows = [(200, "site", None), (201, "site", ""), (202, None, "menu")]
    pages_df = frame(spark, PAGES_SCHEMA, duplicate_rows + unique_rows + edge_case_rows)
    texts = dict(
        collect_sorted(
            drop_boilerplate(pages_df, "site", copies_once=True), "id", "text"
        )
    )
    assert [texts[n] for n in range(100)] == ["story\r\n", "story"] * 50
    assert [texts[n] for n in (100, 200, 201, 202)] == ["page 0", None, "", "menu"]
    assert drop_boilerplate(pages_df, "site").filter("text LIKE '%story%'").isEmpty()
    assert drop_boilerplate(pages_df.limit(0), "site", copies_once=True).isEmpty()
