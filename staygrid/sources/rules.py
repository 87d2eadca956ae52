"""Concept rules that map items, labels, keywords and codes to variables or treatments."""

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

MAX_RULES = 50_000


@dataclass(frozen=True)
class Rule:
    """Maps matching source rows to a target. A valid value x converts to (x + shift) * factor."""

    kind: str
    target: str
    itemid: int | None = None
    code: str | None = None
    code2: str | None = None
    low: float | None = None
    high: float | None = None
    low_open: bool = False
    high_open: bool = False
    shift: float = 0.0
    factor: float = 1.0

    @property
    def least(self) -> float:
        """The minimum valid value. Finite, so one range check also rejects NaN and infinity."""
        low = -math.inf if self.low is None else self.low
        return (
            math.nextafter(low, math.inf) if self.low_open or low == -math.inf else low
        )

    @property
    def greatest(self) -> float:
        """The maximum valid value. Finite, like `least`."""
        high = math.inf if self.high is None else self.high
        return (
            math.nextafter(high, -math.inf)
            if self.high_open or high == math.inf
            else high
        )


def _nan_to_none(value):
    return None if isinstance(value, float) and math.isnan(value) else value


class RuleBook:
    """Rules collected to the driver, so that item ID filters can be pushed down to file scans.

    Rules are configuration and do not grow with the patient count. `load` enforces a size limit,
    which makes every rule table safe to broadcast.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._rules = tuple(rules)

    @classmethod
    def load(cls, concept_rules: DataFrame) -> "RuleBook":
        """Collect all rules except diagnosis titles, which are only used in DataFrame joins."""
        columns = [field.name for field in fields(Rule)]
        rows = (
            concept_rules.filter("kind <> 'title'").select(columns).take(MAX_RULES + 1)
        )
        if len(rows) > MAX_RULES:
            raise ValueError(f"concept_rules has more than {MAX_RULES} rules")
        return cls(Rule(*map(_nan_to_none, row)) for row in rows)

    def __iter__(self):
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)

    def of_kind(self, *kinds: str) -> "RuleBook":
        return RuleBook(rule for rule in self if rule.kind in kinds)

    def for_targets(self, targets: Collection[str]) -> "RuleBook":
        return RuleBook(rule for rule in self if rule.target in targets)

    def values(self, field: str) -> list:
        """Return the sorted, distinct non-null values of a field."""
        return sorted({getattr(rule, field) for rule in self} - {None})

    def targets_by_code(self) -> dict[str, str]:
        """Map each code to its target, taking the last in sort order if there are several."""
        return dict(
            sorted((rule.code, rule.target) for rule in self if rule.code is not None)
        )

    def codes_by_target(self) -> dict[str, list[str]]:
        return {
            name: self.for_targets([name]).values("code")
            for name in self.values("target")
        }

    def bounds_by_target(self) -> dict[str, tuple[float | None, float | None]]:
        """Return the tightest (low, high) bounds per target, with None for an unbounded side."""
        rules_by_target = {
            name: self.for_targets([name]) for name in self.values("target")
        }
        return {
            name: (
                max(rules.values("low"), default=None),
                min(rules.values("high"), default=None),
            )
            for name, rules in rules_by_target.items()
        }
