"""Boilerplate removal: drop lines that occur on too large a fraction of their site's pages.

Only line hashes are shuffled for counting. The result is one sorted array of hashes per site, which
stays small regardless of page count: each listed line occurs on more than `ratio` of the pages, so
the array is shorter than the site's mean lines per page divided by `ratio`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from staygrid.llm.columns import restore_columns, stash_columns
from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step

BOILERPLATE_RATIO = 0.05
MIN_PAGES = 3


def drop_boilerplate(
    pages: DataFrame,
    site_col: str,
    text_col: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    copies_once: bool = False,
    echoes: DataFrame | None = None,
) -> DataFrame:
    """Remove per-site boilerplate lines from each row's text, and add n_lines and n_dropped_lines.

    A line is boilerplate if it occurs on more than `ratio` of the site's pages and on at least
    `min_pages` pages, so that small sites keep their text. Lines are split on line feeds and
    compared by a 64-bit hash after trimming spaces, tabs and carriage returns. A line counts at
    most once per page. Blank lines are always retained, and retained lines are unchanged.

    Each row counts as a page, including duplicates, so a page duplicated often enough within a site
    is treated entirely as boilerplate. With `copies_once`, a site's pages with the same set of
    lines count as one, leaving them intact for downstream deduplication. `echoes` does the same for
    near-duplicates: it holds the key columns of pages that count towards the site's page total but
    not towards line frequencies.

    A null text counts as a page, stays null and has no lines; an empty text is one blank line; a
    text that loses all its lines becomes empty. Rows with a null site keep their text. Existing
    columns named n_lines or n_dropped_lines are overwritten. Texts are processed in full regardless
    of length. Empty input returns no rows.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1")
    stashed_pages = stash_columns(pages, site=col(site_col))
    text = col("input")[text_col]
    lines = split(text, "\n")
    hashes = array_except(transform(lines, _line_hash), array(_line_hash(lit(""))))
    key_cols = [] if echoes is None else echoes.columns
    hashed_pages = stashed_pages.filter("site IS NOT NULL").select(
        "site",
        hashes.alias("hashes"),
        struct(*(f"input.{key}" for key in key_cols)).alias("page"),
    )
    if echoes is None:
        hashed_pages = hashed_pages.withColumn("holds", lit(True))
    else:
        near_duplicates = echoes.distinct().selectExpr(
            "struct(*) AS page", "false AS holds"
        )
        hashed_pages = hashed_pages.join(near_duplicates, "page", "left").fillna(
            {"holds": True}
        )
    if copies_once:
        by_line_set = hashed_pages.groupBy("site", sort_array("hashes").alias("hashes"))
        hashed_pages = save_step(by_line_set.agg(bool_or("holds").alias("holds")))
    boilerplate = save_step(_find_boilerplate_hashes(hashed_pages, ratio, min_pages))

    # Include the partition id in the salt so that even exact duplicates of a page are spread out.
    salt_key = struct(spark_partition_id(), text)
    retained_lines = F.filter(lines, lambda line: ~_is_boilerplate(_line_hash(line)))
    cleaned_pages = salted_join(
        stashed_pages, boilerplate, "site", salt_key, "left"
    ).select("input", array_size(lines).alias("n_lines"), retained_lines.alias("kept"))
    return restore_columns(
        cleaned_pages,
        **{text_col: array_join("kept", "\n")},
        n_lines=zeroifnull("n_lines"),
        n_dropped_lines=zeroifnull(col("n_lines") - array_size("kept")),
    )


def _find_boilerplate_hashes(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted line `hashes` and binary search `steps` for each site with boilerplate."""
    frequent_lines = (
        pages.filter("holds")
        .select("site", explode("hashes").alias("hash"))
        .groupBy("site", "hash")
        .agg(count("*").alias("n_holding"))
        .filter(col("n_holding") >= min_pages)
    )
    page_counts = pages.groupBy("site").agg(count("*").alias("n_pages"))
    steps_expr = (
        "transform(sequence(int(log2(size(hashes))), 0), power -> shiftleft(1, power))"
    )
    return (
        salted_join(save_step(frequent_lines), page_counts, "site", "hash")
        .filter(col("n_holding") / col("n_pages") > ratio)
        .groupBy("site")
        .agg(sort_array(collect_list("hash")).alias("hashes"))
        .withColumn("steps", expr(steps_expr))
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _is_boilerplate(line_hash: Column) -> Column:
    """Binary search `hashes` for `line_hash`; a linear scan per line is too slow on huge pages."""

    def advance_index(index: Column, step: Column) -> Column:
        return when(get("hashes", index + step) <= line_hash, index + step).otherwise(
            index
        )

    return get("hashes", aggregate("steps", lit(0), advance_index)).eqNullSafe(
        line_hash
    )
