"""User-editable JSON rule files: outlier bounds, culture sites and column order.

A folder holds four files per source, e.g. centre_upper_bounds.json. Validation is strict because
a mistake in a hand-edited file would otherwise silently change the output tables.
"""

import json
import math
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, from_json, lit, ltrim, posexplode

from staygrid.layout import CULTURE_SITES, VARIABLES, VITAL_COLUMNS
from staygrid.session import run_concurrently
from staygrid.sources.rules import Rule, RuleBook
from staygrid.storage.location import Location

# Each file is parsed as a single record. Use CSV files or tables for larger rule sets.
MAX_FILE_BYTES = 16 * 1024 * 1024

# The concept rule kind that defines the culture sites for each source.
SITE_KINDS = {"centre": "specimen_site", "network": "culture_site"}

_RULE_FILE_SCHEMAS = {
    "lower_bounds": "map<string, double>",
    "upper_bounds": "map<string, double>",
    "culture_sites": "map<string, string>",
    "column_order": "array<string>",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


class RuleFileError(ValueError):
    """Raised when a rule file is missing or invalid."""

    def __init__(self, file: Location, reason: str):
        super().__init__(f"The rule file {file.path} {reason}")


def scan_rules(file: Location, schema: str) -> DataFrame:
    """Parse a JSON map or array into (key, value) rows. Array elements are keyed by position."""
    if not file.exists() or file.is_folder():
        raise RuleFileError(file, "is missing")
    if file.file_size() > MAX_FILE_BYTES:
        raise RuleFileError(file, f"is larger than {MAX_FILE_BYTES} bytes")
    # The parser ignores trailing content after a top-level value, so wrap the value in an object.
    text = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    wrapped = concat(lit('{"rules": '), text, lit(', "complete": true}'))
    parsed = from_json(
        wrapped,
        f"rules {schema}, complete boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = file.spark.read.text(file.path, wholetext=True).select(
        parsed.alias("file")
    )
    if parsed_df.filter(
        "file.complete AND file.corrupt IS NULL AND file.rules IS NOT NULL"
    ).isEmpty():
        raise RuleFileError(file, f"is not valid JSON of the form {schema}")
    explode_fn = explode if schema.startswith("map") else posexplode
    return parsed_df.select(explode_fn("file.rules").alias("key", "value"))


@dataclass(frozen=True)
class RuleFiles:
    """The contents of one source's rule files. An omitted or null bound means unbounded."""

    source: str
    lower_bounds: dict[str, float]
    upper_bounds: dict[str, float]
    culture_sites: dict[str, str]
    column_order: list[str]

    @classmethod
    def standard(cls, rules: RuleBook, source: str) -> "RuleFiles":
        """Build the defaults from the concept rules, as a starting point for editing."""
        bound_rules = rules.of_kind(f"{source}_bound")
        finite_rules = RuleBook(
            replace(r, low=_finite_or_none(r.low), high=_finite_or_none(r.high))
            for r in bound_rules
        )
        bounds = finite_rules.bounds_by_target()
        return cls(
            source,
            {name: low for name, (low, _) in bounds.items() if low is not None},
            {name: high for name, (_, high) in bounds.items() if high is not None},
            rules.of_kind(SITE_KINDS[source]).targets_by_code(),
            list(VITAL_COLUMNS),
        )

    @classmethod
    def read(cls, folder: Location, source: str) -> "RuleFiles":
        """Read and validate the four rule files. Errors report the file and the reason."""
        files = {
            rule_type: _rule_file_path(folder, source, rule_type)
            for rule_type in _RULE_FILE_SCHEMAS
        }

        def read_entries(rule_type: str) -> dict:
            rows = scan_rules(files[rule_type], _RULE_FILE_SCHEMAS[rule_type]).collect()
            _require_unique(files[rule_type], (row.key for row in rows))
            return {key: value for key, value in sorted(rows) if value is not None}

        lower, upper, sites, order = run_concurrently(
            folder.spark, read_entries, _RULE_FILE_SCHEMAS
        )
        _require_known(
            files["lower_bounds"], lower, VARIABLES, "names unknown variables"
        )
        _require_known(
            files["upper_bounds"], upper, VARIABLES, "names unknown variables"
        )
        _require_known(
            files["culture_sites"], sites.values(), CULTURE_SITES, "names unknown sites"
        )
        _require_unique(files["column_order"], order.values())
        _require_known(
            files["column_order"], order.values(), VITAL_COLUMNS, "has unknown columns"
        )
        _require_known(
            files["column_order"], VITAL_COLUMNS, order.values(), "lacks columns"
        )
        return cls(source, lower, upper, sites, list(order.values()))

    def write(self, folder: Location) -> None:
        """Write the four rule files. Existing files may hold edits and are never overwritten."""
        for rule_type in _RULE_FILE_SCHEMAS:
            text = json.dumps(getattr(self, rule_type), indent=1, ensure_ascii=False)
            _rule_file_path(folder, self.source, rule_type).write_text(text + "\n")

    def applied_to(self, rules: RuleBook) -> RuleBook:
        """Return the concept rules with this source's bounds and sites overridden by the files."""
        bound_kind = f"{self.source}_bound"
        site_kind = SITE_KINDS[self.source]
        return RuleBook(
            [rule for rule in rules if rule.kind not in (bound_kind, site_kind)]
            + [
                Rule(bound_kind, name, low=low)
                for name, low in self.lower_bounds.items()
            ]
            + [
                Rule(bound_kind, name, high=high)
                for name, high in self.upper_bounds.items()
            ]
            + [
                Rule(site_kind, name, code=code)
                for code, name in self.culture_sites.items()
            ]
        )


def _rule_file_path(folder: Location, source: str, rule_type: str) -> Location:
    return folder / f"{source}_{rule_type}.json"


def _finite_or_none(bound: float | None) -> float | None:
    return bound if bound is not None and math.isfinite(bound) else None


def _require_unique(file: Location, names: Iterable) -> None:
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise RuleFileError(file, f"repeats {', '.join(duplicates)}")


def _require_known(
    file: Location, names: Iterable[str], known: Collection, reason: str
) -> None:
    if unknown := sorted(set(names).difference(known)):
        raise RuleFileError(file, f"{reason}: {', '.join(unknown)}")
