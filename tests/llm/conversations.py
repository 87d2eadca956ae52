"""Pure-Python reference implementations of the conversation trie and repair operators."""

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# Valid role transitions, keyed by role initial; '' is the start state.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def group_turns_by_conversation(rows) -> dict[int, list[tuple]]:
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(conversations)


def reference_trie(conversations: list[tuple[int, list]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, subtree_savings, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        child_nodes = [(*node, turn) for turn in children[node]]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        node_savings = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        subtree_savings[node] = node_savings + sum(
            map(subtree_savings.get, child_nodes)
        )
        terminal_ids = sorted(
            conv_id for conv_id, length in members[node] if length == len(node)
        )
        parent_id = min(members[node[:-1]])[0] if node else None
        stats = (
            len(members[node]),
            len(child_nodes),
            leaf_counts[node],
            subtree_savings[node],
        )
        digest = sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        rows.append((min(members[node])[0], len(node), parent_id, *stats, digest))
    return sorted(rows)


def reference_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        duplicate = "duplicate" if (role, text) in seen else None
        faults.append(
            duplicate or (None if last_char[0] in ".!?" else "truncated")
            if last_char
            else "blank"
        )
        seen.add((role, text))
    return faults


def reference_repair(turns: list[tuple]) -> tuple:
    """Build a conversation's repair report by memoising the minimum (cost, audit, lines) per suffix."""
    faults = reference_faults(turns)

    @cache
    def repair_suffix(
        index: int, prev_role: str, consecutive_inserts: int = 0
    ) -> tuple:
        def prepend_edit(cost, action, lines, *next_state):
            suffix = repair_suffix(*next_state)
            return cost + suffix[0], action + suffix[1], lines + suffix[2]

        expected_role = "assistant" if prev_role == "u" else "user"
        candidates = [
            (0 if index == len(turns) and prev_role in ("", "a") else 10**9, "", ())
        ]
        if consecutive_inserts < 3:
            candidates.append(
                prepend_edit(
                    3,
                    "I",
                    (f"{expected_role}:",),
                    index,
                    expected_role[0],
                    consecutive_inserts + 1,
                )
            )
        if index < len(turns):
            _, role, text = turns[index]
            candidates.append(prepend_edit(4, "D", (), index + 1, prev_role))
            if faults[index] in (None, "truncated"):
                penalty = 3 if faults[index] else 0
                candidates.append(
                    prepend_edit(
                        3 + penalty,
                        "R",
                        (f"{expected_role}:{text}",),
                        index + 1,
                        expected_role[0],
                    )
                )
                if role and role[0] in ALLOWED_NEXT_ROLES[prev_role]:
                    candidates.append(
                        prepend_edit(
                            penalty, "K", (f"{role}:{text}",), index + 1, role[0]
                        )
                    )
        return min(candidates)

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = (prev[1][:1] + curr[1][:1] for prev, curr in pairwise(turns))
    n_invalid_transitions = sum(
        transition not in ("su", "ua", "au") for transition in transitions
    )
    cost, audit, lines = repair_suffix(0, "")
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        n_missing_turns,
        *fault_counts,
        n_invalid_transitions,
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )
