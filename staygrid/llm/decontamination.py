"""Detects benchmark contamination in training documents by winnowing, without Python UDFs.

Every k-word n-gram is hashed, and each sliding window keeps only its minimum hash as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same fingerprint, so there are no
false negatives, while a text has only about two fingerprints per seven words.

The corpus is scanned once and never shuffled. A Bloom filter of the benchmark fingerprints drops
nearly all document fingerprints map-side, and the rest keep a few words of context. Those that
match a benchmark fingerprint are extended to the corresponding windows, which are then compared
exactly. Both joins are many-to-one, so a phrase shared by many items and many documents does not
cause a join explosion.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from staygrid.functions.constants import literal_struct_array
from staygrid.operators.bloom import BloomFilter
from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Words are delimited by non-alphanumeric ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# An n-gram packs its hash into the high bits of a long and its position into the low bits, so hash
# ties resolve to the earliest position.
_POSITION_BITS = 31


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, n_words, contaminated `spans`, n_hit and item_ids.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is
    shorter. `n_hit` counts the document words covered by a matching window. `spans` are the maximal
    runs of those words, as zero-based, half-open (start, stop) intervals. `item_ids` lists the
    distinct matching items in sorted order. Only A to Z are lowercased. `gram_words` does not
    affect the result.

    Null or empty text has no words in either input. Long texts are not truncated. Every row of
    `docs` produces an output row, even if its id is null or duplicated. Items that share an id are
    listed once, and items with a null id are matched but not listed. Extra columns are ignored.
    Empty `docs` produces no rows, and an empty benchmark produces no matches.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("A gram has at least one word, and at most those of a window")
    items = benchmark.select(col(item_col).alias("item"), _split_words(text_col))
    windows = save_step(_build_benchmark_windows(items, window_words, gram_words))
    window_extents = collect_set(struct("offset", "length")).alias("reaches")
    fingerprints = save_step(windows.groupBy("k", "fingerprint").agg(window_extents))
    passages = windows.groupBy("passage").agg(
        sort_array(collect_set("item")).alias("items")
    )

    texts = docs.select(col(id_col).alias("id"), _split_words(text_col))
    seeds = save_step(_find_seed_matches(texts, fingerprints, window_words, gram_words))
    candidates = save_step(
        _extend(seeds, fingerprints, margin=window_words - gram_words)
    )
    hits = salted_join(
        candidates, save_step(passages), "passage", struct("row", "start")
    )
    empty_items = array().cast(passages.schema["items"].dataType)
    return (
        seeds.filter("leads")
        .join(_merge_hit_spans(hits), "row", "left")
        .select(
            col("id").alias(id_col),
            "n_words",
            coalesce("spans", array()).alias("spans"),
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("items", empty_items).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    contamination: DataFrame,
    max_share: float = 0.0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Drop documents in which `find_contamination` matched more than `max_share` of the words.

    Rows that share an id are dropped together, and rows with a null id are always kept.
    """
    contaminated_ids = contamination.filter(
        col("n_hit") > max_share * col("n_words")
    ).select(id_col)
    return docs.join(contaminated_ids, id_col, "left_anti").select(docs["*"])


def _split_words(text_col: str) -> Column:
    replacements = ascii_lowercase + " " * len(SEPARATORS)
    normalised = translate(
        coalesce(text_col, lit("")), ascii_uppercase + SEPARATORS, replacements
    )
    return array_remove(split(normalised, " "), "").alias("words")


def _winnow(texts: DataFrame, gram_words: int) -> DataFrame:
    """Return the `fingerprint` and `position` of the minimum-hash n-gram in each sliding window.

    Windows have `length` words and n-grams have `k`. `fresh` is false if the previous window
    selected the same n-gram. A text too short for any window produces one row with a null `start`.
    """
    next_word_args = "".join(
        f", if(k > {n}, get(words, at + {n}), NULL)" for n in range(1, gram_words)
    )
    gram_expr = f"(xxhash64(word{next_word_args}) << {_POSITION_BITS}) | at"
    starts_expr = "if(size(words) >= length, sequence(0, size(words) - length), NULL)"
    min_gram_expr = "array_min(slice(grams, {}, length - k + 1))".format
    return (
        texts.withColumn("grams", expr(f"transform(words, (word, at) -> {gram_expr})"))
        .withColumn("start", explode_outer(expr(starts_expr)))
        .withColumn("least", expr(min_gram_expr("start + 1")))
        .selectExpr(
            *texts.columns,
            "start",
            f"least >> {_POSITION_BITS} AS fingerprint",
            f"int(least & {(1 << _POSITION_BITS) - 1}) AS position",
            f"if(start > 0, least <> {min_gram_expr('start')}, true) AS fresh",
        )
    )


def _build_benchmark_windows(
    items: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each item's windows as `passage` rows, with the fingerprint and its `offset`."""
    sized_items = items.filter("size(words) > 0").selectExpr(
        "*",
        f"least(size(words), {gram_words}) AS k",
        f"least(size(words), {window_words}) AS length",
    )
    return _winnow(sized_items, gram_words).selectExpr(
        "item",
        "k",
        "fingerprint",
        "position - start AS offset",
        "length",
        "array_join(slice(words, start + 1, length), ' ') AS passage",
    )


def _find_seed_matches(
    texts: DataFrame, fingerprints: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return the fingerprints that pass the benchmark Bloom filter, with their `context` words.

    One row per text is flagged `leads` and always kept; its context is null unless it passed.
    """
    # A window's minimum n-gram is also the minimum of a shorter window inside it, so each k only
    # needs its shortest window length.
    min_lengths = (
        fingerprints.groupBy("k").agg(F.min(array_min("reaches.length"))).collect()
    )
    sizes = sorted(min_lengths) or [(gram_words, window_words)]
    indexed_texts = texts.withColumn("row", monotonically_increasing_id())
    sized_texts = indexed_texts.select(
        "*", inline(literal_struct_array(sizes, k="int", length="int"))
    )
    doc_fingerprints = _winnow(sized_texts, gram_words).filter("fresh")
    # A single slice keeps the generated loop over the windows small enough for the JVM to compile.
    margin = window_words - gram_words
    context_expr = (
        f"slice(words, greatest(position - {margin}, 0) + 1, {margin + window_words})"
    )
    return (
        BloomFilter.of(fingerprints, "fingerprint")
        .mark(doc_fingerprints, "passes", "fingerprint")
        .withColumn("leads", expr(f"k = {sizes[0][0]} AND nvl(start, 0) = 0"))
        .filter("leads OR passes")
        .withColumn("n_words", size("words").cast("long"))
        .withColumn("context", expr(f"if(passes, {context_expr}, NULL)"))
        .select(
            "row", "id", "n_words", "leads", "k", "fingerprint", "position", "context"
        )
    )


def _extend(seeds: DataFrame, fingerprints: DataFrame, margin: int) -> DataFrame:
    """Extend each seed to a candidate (start, stop, passage) per matching window offset and length."""
    candidate_seeds = seeds.filter("context IS NOT NULL")
    salt_key = struct("row", "position")
    words_expr = f"slice(context, least(position, {margin}) - offset + 1, length)"
    return (
        salted_join(candidate_seeds, fingerprints, "fingerprint", salt_key, also=["k"])
        .select("row", "n_words", "position", "context", inline("reaches"))
        .filter("position >= offset AND position - offset + length <= n_words")
        .selectExpr(
            "row",
            "position - offset AS start",
            "position - offset + length AS stop",
            f"array_join({words_expr}, ' ') AS passage",
        )
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits into `spans` per `row`, with n_hit and matched `items`."""
    hit_window = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        hit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_stop = greatest(prev_max_stop, "stop")
    boundaries = {
        "opens": when(col("start") <= prev_max_stop, None).otherwise(col("start")),
        "closes": when(lead("start").over(hit_window) <= max_stop, None).otherwise(
            max_stop
        ),
    }
    starts, stops = (sort_array(collect_list(name)) for name in boundaries)
    return (
        hits.withColumns(boundaries)
        .groupBy("row")
        .agg(
            arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans"),
            (F.sum("closes") - F.sum("opens")).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
    )
