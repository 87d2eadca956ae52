"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from staygrid.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from staygrid.llm.role_parser import ALTERNATING_GRAMMAR, EditCosts, RoleParser
from tests.llm.conversations import (
    TURNS_SCHEMA,
    group_turns_by_conversation,
    reference_repair,
)
from tests.support import frame, collect_sorted

# An assistant turn may or may not end the exchange, so the parser has to branch.
TOOL_CALL_GRAMMAR = {
    **ALTERNATING_GRAMMAR,
    "Exchange": ["u a", "u Calls a"],
    "Calls": ["a t", "Calls a t"],
}


def brute_force_min_cost_script(initials, pattern, costs):
    insert_options = [(0, "", ""), *((costs.insert, "I", role) for role in "ua")]
    edit_options = [insert_options]
    for initial in initials:
        rerole_options = ((costs.rerole, "R", role) for role in "ua")
        edit_options += [
            [(0, "K", initial), (costs.delete, "D", ""), *rerole_options],
            insert_options,
        ]
    scripts = (zip(*script) for script in product(*edit_options))
    return min(
        (sum(c), "".join(a))
        for c, a, roles in scripts
        if pattern.fullmatch("".join(roles))
    )


@pytest.mark.parametrize(
    "grammar, pattern, costs",
    [
        (ALTERNATING_GRAMMAR, "(s?(ua)+)?", EditCosts()),
        (TOOL_CALL_GRAMMAR, "(s?(u(at)*a)+)?", EditCosts(2, 3, 2)),
    ],
)
def test_parser_finds_min_cost_edit_script(grammar, pattern, costs):
    parser = RoleParser(grammar, "ua", costs)
    for initials in (
        roles for length in range(4) for roles in product("suat", repeat=length)
    ):
        edits = parser.repair((initial, None) for initial in initials)
        actual = sum(edit.cost for edit in edits), "".join(
            edit.action for edit in edits
        )
        assert actual == brute_force_min_cost_script(
            initials, re.compile(pattern), costs
        )


@pytest.mark.parametrize(
    "grammar",
    [{"C": ["", "u C a"]}, {"C": ["u E u", "a E a"], "E": ["s"]}, {"C": ["s u a"]}],
)
def test_parser_rejects_unsupported_grammar(grammar):
    with pytest.raises(ValueError):
        RoleParser(grammar, "ua", EditCosts())


def test_repairs_duplicate_blank_and_wrong_role_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because! \n"),
        (1, 5, "assistant", "\t"),
        (1, 6, "user", "Thanks."),
    ]
    turns_df = frame(spark, TURNS_SCHEMA, rows)
    assert collect_sorted(build_repair_report(turns_df))[0][:-1] == (
        1,
        2,
        1,
        1,
        0,
        2,
        14,
        "KKDIKDR",
    )
    assert collect_sorted(
        get_repaired_turns(repair_conversations(turns_df)), "turn", "role", "text"
    ) == [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (2, "assistant", ""),
        (3, "user", "Because! \n"),
        (4, "assistant", "Thanks."),
    ]


def test_repair_matches_reference_on_edge_cases(spark):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = ["Yes.", "No!", "Eh?\x0b", "So.\xa0", "and", "é.", " \r\n", "", None]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-1, 12)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(600)
        for _ in range(rng.randint(1, 14))
    ]
    rows.append((600, 0, "user", "long " * 300_000))
    turns_df = frame(spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "Lost.")])
    conflicting_cols_df = turns_df.selectExpr(
        "*", "1 AS fault", "2 AS copy", "3 AS cost"
    )
    expected = [
        (conv_id, *reference_repair(turns))
        for conv_id, turns in group_turns_by_conversation(rows).items()
    ]
    assert collect_sorted(build_repair_report(conflicting_cols_df)) == expected


def test_repairs_conversation_spanning_multiple_batches(spark):
    messages = [(("user", "assistant")[n % 2], f"Turn {n}.") for n in range(30_000)]
    rows = [(1, n, *turn) for n, turn in enumerate(messages) if n != 20_001]
    messages[20_001] = ("assistant", "")
    digest = sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    audit = "K" * 20_001 + "I" + "K" * 9998
    report_df = build_repair_report(frame(spark, TURNS_SCHEMA, rows))
    assert collect_sorted(report_df) == [(1, 1, 0, 0, 0, 1, 3, audit, digest)]


def test_handles_conversations_without_turns(spark):
    empty_df = frame(spark, TURNS_SCHEMA, [])
    assert build_repair_report(empty_df).count() == 0
    conv_ids_df = frame(spark, "conv_id long", [(4,), (4,), (None,)])
    assert collect_sorted(build_repair_report(empty_df, conv_ids_df)) == [
        (4, *reference_repair([]))
    ]
