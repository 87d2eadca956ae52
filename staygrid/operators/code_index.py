"""A prefix index for matching codes, such as diagnoses, against any number of code ranges.

A code matches a range if, truncated to the length of first_code, it is between first_code and
last_code. It must therefore start with the common prefix of the two bounds, followed by a
character between their next characters. Each range is indexed under every such prefix, and each
code probes the index with its own prefixes. This turns the range join into a single equi-join
whose plan does not depend on the number of ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, translate

from staygrid.functions.constants import create_lookup_table
from staygrid.operators.joins import fits_broadcast, join_lookup
from staygrid.sources.rules import RuleBook
from staygrid.storage.scratch import save_step

RANGE_COLUMNS = {"icd_version": "int", "first_code": "string", "last_code": "string"}

# Longer common prefixes are truncated, so a code needs at most MAX_PREFIX_LENGTH + 1 lookups.
MAX_PREFIX_LENGTH = 8

# A non-ASCII character after the common prefix is clamped to this, bounding the entries per range.
_NON_ASCII_CODE = 128


@dataclass(frozen=True)
class CodeIndex:
    """A prefix index of code ranges, which may be nested or overlapping.

    Ranges with reversed or null bounds match nothing. The columns in `on` are additional join keys.
    """

    entries: DataFrame
    on: Sequence[str]
    is_small: bool

    @classmethod
    def of_table(cls, ranges: DataFrame, on: Sequence[str] = ()) -> "CodeIndex":
        """Index and save the distinct rows of a table of any size with first_code and last_code."""
        entries = save_step(_build_index_entries(ranges.distinct()))
        return cls(entries, on, fits_broadcast(entries))

    @classmethod
    def of_rules(cls, spark: SparkSession, rules: RuleBook) -> "CodeIndex":
        """Index each rule's range (code to code2) with its `target`. Rule books are always small."""
        rows = ((rule.target, rule.code, rule.code2) for rule in rules)
        schema = dict.fromkeys(("target", "first_code", "last_code"), "string")
        return cls(
            _build_index_entries(create_lookup_table(spark, rows, **schema)),
            (),
            is_small=True,
        )

    def match_codes(self, df: DataFrame, code_col: str) -> DataFrame:
        """Join each row to every range that contains its code, keeping the columns of both.

        String lengths and comparisons use code points. Null codes never match.
        """
        prefix_lengths = f"sequence(0, greatest(least(length({code_col}) - 1, {MAX_PREFIX_LENGTH}), 0))"
        probes = (
            df.dropna(subset=[code_col])
            .withColumn("_stem", explode(expr(prefix_lengths)))
            .withColumn(
                "_prefix",
                expr(
                    f"left({code_col}, _stem) || char({_char_after_prefix_expr(code_col)})"
                ),
            )
        )
        candidates = join_lookup(
            probes, self.entries, ["_prefix", *self.on], is_small=self.is_small
        )
        in_range = (
            f"left({code_col}, length(first_code)) BETWEEN first_code AND last_code"
        )
        return candidates.filter(in_range).drop("_stem", "_prefix")


def strip_code_dots(df: DataFrame, *code_cols: str) -> DataFrame:
    """Remove dots from the given code columns, since 428.0 and 4280 are the same diagnosis."""
    return df.withColumns(
        {code_col: translate(code_col, ".", "") for code_col in code_cols}
    )


def _build_index_entries(ranges: DataFrame) -> DataFrame:
    is_common_prefix = (
        "n < length(first_code) AND left(first_code, n) = left(last_code, n)"
    )
    # The empty string is a prefix of every code, so an empty first_code matches all codes.
    last_char = f"if(first_code = '', {_NON_ASCII_CODE}, {_char_after_prefix_expr('last_code')})"
    return (
        ranges.filter("first_code <= last_code")
        .withColumn(
            "_stem",
            expr(
                f"size(filter(sequence(1, {MAX_PREFIX_LENGTH}), n -> {is_common_prefix}))"
            ),
        )
        .withColumn(
            "_next",
            expr(
                f"explode(sequence({_char_after_prefix_expr('first_code')}, {last_char}))"
            ),
        )
        .withColumn("_prefix", expr("left(first_code, _stem) || char(_next)"))
        .drop("_stem", "_next")
    )


def _char_after_prefix_expr(code_col: str) -> str:
    return f"least(ascii(substring({code_col}, _stem + 1, 1)), {_NON_ASCII_CODE})"
