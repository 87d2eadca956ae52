"""Finds the minimum-cost edits that make a role sequence match a grammar, using GLR parsing.

All parses advance together on a graph-structured stack (Tomita, 1985). The stack forks at each
shift/reduce conflict in the LR(0) automaton and for every edit that a turn allows. After each turn,
stacks with the same top state are merged into one node, which keeps the minimum (cost, audit), where
the audit is the sequence of edit actions. Each turn therefore takes constant time, regardless of
conversation length.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

# Maps each nonterminal to its productions. The first key is the start symbol, and any symbol that
# is not a key is a terminal: the initial of a role.
Grammar = Mapping[str, Sequence[str]]

ALTERNATING_GRAMMAR = {
    "Conversation": ["", "Dialogue", "s Dialogue"],
    "Dialogue": ["Exchange", "Dialogue Exchange"],
    "Exchange": ["u a"],
}

DELETE, INSERT, KEEP, REROLE = "DIKR"

_STEP_CACHE_SIZE = 20_000


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; a truncated turn adds `truncated` unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "No edit may cost less than nothing, and an insertion costs something"
            )


class Edit(NamedTuple):
    action: str
    initial: str
    cost: int


class _ParseItem(NamedTuple):
    """An LR(0) item: a production of `size` symbols for `name`, with `rest` after the dot."""

    name: str
    size: int
    rest: tuple[str, ...]


class _Node(NamedTuple):
    """A graph-structured stack node: an LR state and its predecessor nodes in `below`."""

    state: frozenset[_ParseItem]
    below: frozenset["_Node"]


class _StackTop(NamedTuple):
    """A stack top with its cost relative to the cheapest top and the sort rank of its audit."""

    node: _Node
    cost: int
    rank: int


class RoleParser:
    """Repairs sequences of role initials. Only `assignable` roles are substituted or inserted."""

    def __init__(self, grammar: Grammar, assignable: Iterable[str], costs: EditCosts):
        self._rules = {
            name: [tuple(production.split()) for production in grammar[name]]
            for name in grammar
        }
        self._assignable = sorted(assignable)
        self._costs = costs
        self._goto, self._shift, self._padded = map(
            cache, (self._goto, self._shift, self._padded)
        )
        # Most conversations share a few role patterns, so parser steps have a high cache hit rate.
        self._advance = lru_cache(_STEP_CACHE_SIZE)(self._advance)
        self._finish = lru_cache(_STEP_CACHE_SIZE)(self._finish)
        self._bottom = _Node(
            self._closure([_ParseItem("", 1, (next(iter(grammar)),))]), frozenset()
        )
        self._require_mergeable_tops()

    def repair(self, turns: Iterable[tuple[str, str | None]]) -> list[Edit]:
        """Return the minimum-cost edits for (initial, fault) turns.

        Ties go to the lexicographically smallest action sequence.
        """
        tops, histories = (_StackTop(self._bottom, 0, 0),), [None]
        for initial, fault in turns:
            tops, backpointers = self._advance(tops, initial, fault)
            histories = [
                (histories[top_index], edits) for top_index, edits in backpointers
            ]
        top_index, edits = self._finish(tops)
        history = (histories[top_index], edits)
        reversed_edits = []
        while history:
            history, edits = history
            reversed_edits += reversed(edits)
        return reversed_edits[::-1]

    def _advance(
        self, tops: tuple[_StackTop, ...], initial: str, fault: str | None
    ) -> tuple:
        """Consume one turn and return the new tops with their (top index, edits) backpointers."""
        candidates = defaultdict(list)
        predecessors = defaultdict(set)
        for top_index, top in enumerate(tops):
            for padded_node, insertions in self._padded(top.node):
                for node, edit in self._moves(padded_node, initial, fault):
                    candidates[node.state].append(
                        _make_repair_candidate(top_index, top, (*insertions, edit))
                    )
                    predecessors[node.state] |= node.below
        costs, audits, backpointers = zip(*map(min, candidates.values()))
        nodes = (_Node(state, frozenset(predecessors[state])) for state in candidates)
        ranks = map(sorted(audits).index, audits)
        return (
            tuple(map(_StackTop, nodes, (cost - min(costs) for cost in costs), ranks)),
            backpointers,
        )

    def _finish(self, tops: tuple[_StackTop, ...]) -> tuple[int, tuple[Edit, ...]]:
        """Return the index of the top with the best repair and the insertions that complete it."""
        candidates = (
            _make_repair_candidate(top_index, top, insertions)
            for top_index, top in enumerate(tops)
            for padded_node, insertions in self._padded(top.node)
            if self._accepts(padded_node)
        )
        return min(candidates)[-1]

    def _moves(
        self, node: _Node, initial: str, fault: str | None
    ) -> Iterator[tuple[_Node, Edit]]:
        yield node, Edit(DELETE, initial, self._costs.delete)
        if fault in (None, "truncated"):
            penalty = self._costs.truncated if fault else 0
            substitutions = (
                Edit(REROLE, new_initial, self._costs.rerole + penalty)
                for new_initial in self._assignable
            )
            for edit in (Edit(KEEP, initial, penalty), *substitutions):
                yield from (
                    (shifted, edit) for shifted in self._shift(node, edit.initial)
                )

    def _padded(self, node: _Node) -> list[tuple[_Node, tuple[Edit, ...]]]:
        """Return the node and each top reachable by insertions alone, with the fewest needed."""
        reachable = [(node, ())]
        seen_states = {node.state}
        for top, insertions in reachable:
            for initial in self._assignable:
                edits = (*insertions, Edit(INSERT, initial, self._costs.insert))
                new_tops = [
                    shifted
                    for shifted in self._shift(top, initial)
                    if shifted.state not in seen_states
                ]
                seen_states.update(shifted.state for shifted in new_tops)
                reachable += [(shifted, edits) for shifted in new_tops]
        return reachable

    def _shift(self, node: _Node, initial: str) -> list[_Node]:
        """Return the tops reached by shifting `initial` after any sequence of reductions."""
        predecessors = defaultdict(set)
        for top in self._reductions(node):
            if initial not in self._rules and (state := self._goto(top.state, initial)):
                predecessors[state].add(top)
        return [_Node(state, frozenset(tops)) for state, tops in predecessors.items()]

    def _reductions(self, node: _Node) -> list[_Node]:
        """Return the node and every top reachable by reductions along any of its stack paths."""
        reachable = [node]
        for top in reachable:
            _check_bounded_recursion(top)
            for name, size, _ in (
                item for item in top.state if item.name and not item.rest
            ):
                ancestors = {top}
                for _ in range(size):
                    ancestors = {
                        predecessor
                        for ancestor in ancestors
                        for predecessor in ancestor.below
                    }
                reduced_tops = {
                    _Node(self._goto(ancestor.state, name), frozenset([ancestor]))
                    for ancestor in ancestors
                }
                reachable += reduced_tops.difference(reachable)
        return reachable

    def _accepts(self, node: _Node) -> bool:
        return any(_ParseItem("", 1, ()) in top.state for top in self._reductions(node))

    def _goto(self, state: frozenset[_ParseItem], symbol: str) -> frozenset[_ParseItem]:
        matching_items = (item for item in state if item.rest[:1] == (symbol,))
        return self._closure(
            [item._replace(rest=item.rest[1:]) for item in matching_items]
        )

    def _closure(self, items: list[_ParseItem]) -> frozenset[_ParseItem]:
        for name in (item.rest[0] for item in items if item.rest):
            predicted = {
                _ParseItem(name, len(rule), rule) for rule in self._rules.get(name, ())
            }
            items += predicted.difference(items)
        return frozenset(items)

    def _require_mergeable_tops(self) -> None:
        """Validate that continuations depend only on the top state, so merging loses no repair."""
        continuations_by_state = {}
        reachable = [self._bottom]
        for node in reachable:
            expected_symbols = {
                item.rest[0]
                for top in self._reductions(node)
                for item in top.state
                if item.rest
            }
            shifted = {
                top
                for initial in expected_symbols
                for top in self._shift(node, initial)
            }
            continuations = self._accepts(node), {top.state for top in shifted}
            if (
                continuations_by_state.setdefault(node.state, continuations)
                != continuations
            ):
                raise ValueError(
                    "What may follow a rule must not depend on where it is used"
                )
            reachable += shifted.difference(reachable)
        if not any(self._accepts(node) for node, _ in self._padded(self._bottom)):
            raise ValueError(
                "The grammar must allow a conversation of assignable roles alone"
            )


def _make_repair_candidate(
    top_index: int, top: _StackTop, edits: tuple[Edit, ...]
) -> tuple:
    """Build a (cost, audit, (top_index, edits)) tuple that sorts in the same order as full repairs.

    The audits of all tops have consumed the same turns, so none is a prefix of another. Comparing
    their ranks is therefore equivalent to comparing the audits themselves.
    """
    audit = top.rank, "".join(edit.action for edit in edits)
    return top.cost + sum(edit.cost for edit in edits), audit, (top_index, edits)


def _check_bounded_recursion(top: _Node) -> None:
    ancestors = top.below
    while ancestors:
        if any(node.state == top.state for node in ancestors):
            raise ValueError("A rule may repeat only by naming itself first")
        ancestors = {predecessor for node in ancestors for predecessor in node.below}
