"""Detects faults in conversations and repairs their role sequences with minimum-cost edits.

Turns are shuffled once and checked with window functions. Each conversation is then streamed
through its task twice: first without text, so that `role_parser` can compute the edits, and then
with text to apply them. A conversation's text is never fully buffered, so even one that makes up a
third of the table is sorted on disk and needs memory only for its list of edits.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    left,
    lit,
    right,
    row_number,
    rtrim,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from staygrid.llm.digests import EMPTY_SHA256, digest_consecutive_rows
from staygrid.llm.role_parser import (
    ALTERNATING_GRAMMAR,
    DELETE,
    INSERT,
    REROLE,
    EditCosts,
    Grammar,
    RoleParser,
)

ASSIGNABLE_ROLES = ("user", "assistant")

# Allowed role transitions, as pairs of role initials.
LEGAL_PAIRS = ("su", "ua", "au")

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_DIAGNOSTIC_COLUMNS = ("turn", "fault", "gap", "illegal")
_STEPS_PER_BATCH = 1000


def diagnose_turns(
    turns: DataFrame, legal_pairs: Sequence[str] = LEGAL_PAIRS
) -> DataFrame:
    """Annotate each (conv_id, turn, role, text) with `position`, `fault`, `gap` and `illegal`.

    Turns are ordered by number, nulls first, with ties broken by role and text. `fault` is the
    first that applies: 'blank' (only ASCII whitespace), 'duplicate' (same role and text as an
    earlier turn) or 'truncated' (the last non-whitespace character is not one of . ! ?). `gap`
    counts the turn numbers skipped before the turn. `illegal` flags a role transition that is not
    in `legal_pairs`.

    Null roles and texts become empty strings. Rows with a null conv_id and extra columns are
    dropped.
    """
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    valid_turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", col("turn").cast("long"), *filled_cols
    )
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")

    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("copy") > 1, "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    initial = left("role", lit(1))
    transition = concat(lag(initial).over(turn_window), initial)
    gap = try_subtract("turn", lag("turn").over(turn_window)) - 1
    return (
        valid_turns.repartition("conv_id")
        .withColumn("copy", row_number().over(duplicate_window))
        .select(
            *valid_turns.columns,
            (row_number().over(turn_window) - 1).alias("position"),
            fault.alias("fault"),
            greatest(gap, lit(0)).alias("gap"),
            coalesce(~transition.isin(*legal_pairs), lit(False)).alias("illegal"),
        )
    )


def repair_conversations(
    turns: DataFrame,
    grammar: Grammar = ALTERNATING_GRAMMAR,
    costs: EditCosts = EditCosts(),
    assignable: Sequence[str] = ASSIGNABLE_ROLES,
    legal_pairs: Sequence[str] = LEGAL_PAIRS,
) -> DataFrame:
    """Return each conversation's minimum-cost repair, one row per `step`, ordered in one partition.

    `action` is K (keep the turn), R (change its role to an assignable one), D (delete it) or I
    (insert an empty turn). Blank and duplicate turns are always deleted. The resulting role
    initials match the grammar, and cost ties are broken by the lexicographic order of the actions.
    Each step includes its `cost`, the resulting role and text, and the `diagnose_turns` diagnostics.

    Nulls, ordering ties and extra columns are handled as in `diagnose_turns`. Long texts are not
    truncated, repeated rows count as duplicates, and empty input produces no rows.
    """
    roles = {role[:1]: role for role in assignable}
    # Validate the grammar on the driver so that it fails here rather than in a task.
    RoleParser(grammar, roles, costs)
    two_pass_turns = (
        diagnose_turns(turns, legal_pairs)
        .withColumn("in_full", explode(lit([False, True])))
        .withColumn("text", when(col("in_full"), col("text")))
        .sortWithinPartitions("conv_id", "in_full", "position")
        .select("conv_id", "in_full", "role", "text", *_DIAGNOSTIC_COLUMNS)
    )
    step_exprs = ("0L AS step", "'' AS action", "0L AS cost")
    schema = two_pass_turns.selectExpr(
        "conv_id", *step_exprs, "role", "text", *_DIAGNOSTIC_COLUMNS
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def repair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        steps = _generate_repair_steps(rows, RoleParser(grammar, roles, costs), roles)
        for step_batch in batched(steps, _STEPS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*step_batch))), schema=arrow_schema
            )

    return two_pass_turns.mapInArrow(repair_partition, schema)


def get_repaired_turns(steps: DataFrame) -> DataFrame:
    """Return the repaired conversations as (conv_id, turn, role, text), numbering turns from 0."""
    turn = (
        row_number().over(Window.partitionBy("conv_id").orderBy("step")).cast("long")
        - 1
    )
    retained_steps = steps.where(col("action") != DELETE)
    return retained_steps.select("conv_id", turn.alias("turn"), "role", "text")


def build_repair_report(
    turns: DataFrame, expected: DataFrame | None = None, **repair_options
) -> DataFrame:
    """Summarise the faults and edits from `repair_conversations` for each conversation.

    The report has totals for gaps, blank, duplicate, truncated, illegal and cost; the ordered
    actions as `audit`; and repaired_sha256, the digest of the repaired turns as 'role:text' lines.
    A conv_id in `expected` with no turns gets zero totals, an empty audit and `EMPTY_SHA256`.
    """
    line = when(col("action") != DELETE, concat_ws(":", "role", "text"))
    lines = repair_conversations(turns, **repair_options).withColumn("text", line)
    steps = digest_consecutive_rows(lines, "conv_id", "text", "\n")
    if expected is not None:
        steps = steps.unionByName(
            expected.select("conv_id").dropna(), allowMissingColumns=True
        )
    # Pack each step and action into one long so that collect_list holds eight bytes per action.
    actions = "sort_array(collect_list(step * 256 + ascii(action)))"
    return steps.groupBy("conv_id").agg(
        zeroifnull(try_sum("gap")).alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        zeroifnull(F.sum("cost")).alias("cost"),
        expr(
            f"array_join(transform({actions}, packed -> char(packed % 256)), '') AS audit"
        ),
        coalesce(F.max("sha256"), lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )


def _generate_repair_steps(
    rows: Iterable[tuple], parser: RoleParser, roles: Mapping[str, str]
) -> Iterator[tuple]:
    """Compute edits from each conversation's text-free rows and apply them to its full rows."""
    passes = groupby(rows, itemgetter(0, 1))
    for (conv_id, _), metadata_rows in passes:
        edits = parser.repair(
            (role[:1], fault) for _, _, role, _, _, fault, *_ in metadata_rows
        )
        _, full_rows = next(passes)
        for step, (action, initial, cost) in enumerate(edits):
            if action == INSERT:
                role, rest = roles[initial], ("", *[None] * len(_DIAGNOSTIC_COLUMNS))
            else:
                _, _, role, *rest = next(full_rows)
            yield conv_id, step, action, cost, (
                roles[initial] if action == REROLE else role
            ), *rest
