import random
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from staygrid.llm.url_filter import index_rules, classify_urls
from tests.support import frame, collect_sorted

RULES_SCHEMA = "rule string, verdict string"
URLS_SCHEMA = "page_id long, url string"


def rule_matches(rule, host, path):
    rule_host, slash, rule_path = rule.removesuffix("$").partition("/")
    suffix = "" if rule.endswith("$") else "*"
    return fnmatchcase(f".{host}", f"*.{rule_host}") and fnmatchcase(
        path, slash + rule_path + suffix
    )


def test_indexed_rule_lookup_matches_brute_force(spark, hot_keys):
    rng = random.Random(2)

    def join_random_parts(separator, parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    parts = ["a", "ab", "b", "1", "12", "a-b", "é", "(a+"]
    patterns = ["*", "a*", "*b", ""]
    rules = {
        join_random_parts(".", parts + patterns[:3])
        + rng.choice(["", "/" + join_random_parts("/", parts + patterns)])
        + rng.choice(["", "", "$"]): rng.choice(["allow", "block"])
        for _ in range(400)
    }
    urls = [
        (
            join_random_parts(".", parts),
            rng.choice(["", "/" + join_random_parts("/", parts)]),
        )
        for _ in range(500)
    ]

    def find_longest_match(host, path):
        matches = [
            (len(r), verdict, r)
            for r, verdict in rules.items()
            if rule_matches(r, host, path)
        ]
        _, verdict, rule = max(matches, default=(0, "allow", None))
        return rule, verdict

    pages_df = frame(
        spark,
        URLS_SCHEMA,
        [(n, f"http://{h}{p}?q=a/b") for n, (h, p) in enumerate(urls)],
    )
    classified_df = classify_urls(
        pages_df, frame(spark, RULES_SCHEMA, list(rules.items()))
    )
    expected = [(n, *url, *find_longest_match(*url)) for n, url in enumerate(urls)]
    assert (
        collect_sorted(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert len({row[3] for row in expected}) > 50


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = ["example.org/es/", "example.org/en/1", "ads*.org/", "*/x"]
    rules_df = frame(spark, RULES_SCHEMA, [(pattern, "block") for pattern in patterns])
    token_counts = [
        ("example", 90),
        ("org", 50),
        ("en", 60),
        ("es", 10),
        ("1", 1),
        ("ads", 1),
    ]
    index_df = index_rules(
        rules_df, frame(spark, "token string, n_urls long", token_counts)
    )
    assert dict(collect_sorted(index_df, "rule", "token")) == dict(
        zip(patterns, ["es", "org", "org", ""])
    )


def test_handles_edge_case_urls_rules_and_column_name_collisions(spark):
    urls = [
        None,
        "",
        "a.org/x",
        "HTTP://WWW.É.ORG/Up#://b",
        "x://a.org",
        "x://a.org:80/",
    ]
    urls += ["x://borg/", "x://a.org/" + "y" * 200_000]
    pages_df = frame(
        spark, URLS_SCHEMA, [*enumerate(urls), (0, None), (None, "x://org/")]
    )
    pages_df = pages_df.withColumns({"host": lit(1), "token": lit(2)})
    rule_rows = [
        ("org/", "allow"),
        ("org/", "block"),
        ("org/", "block"),
        (None, "block"),
        ("*", None),
    ]
    rules_df = frame(spark, RULES_SCHEMA, rule_rows)
    assert collect_sorted(
        classify_urls(pages_df, rules_df), "page_id", "host", "rule", "verdict"
    ) == [
        (None, "org", "org/", "block"),
        *((n, "", None, "allow") for n in range(3)),
        (3, "www.É.org", "org/", "block"),
        (4, "a.org", None, "allow"),
        (5, "a.org:80", None, "allow"),
        (6, "borg", None, "allow"),
        (7, "a.org", "org/", "block"),
    ]
    unmatched_df = classify_urls(pages_df, rules_df.limit(0), default="block")
    assert set(collect_sorted(unmatched_df, "verdict")) == {("block",)}
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
    with pytest.raises(PySparkException, match="allow or block"):
        classify_urls(pages_df, frame(spark, RULES_SCHEMA, [("org/", "deny")]))
