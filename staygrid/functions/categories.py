"""Category recoding, bucketing and string matching."""

import re
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, try_element_at, when

from staygrid.functions.constants import constant

# Age bands used in reports. Upper bounds are inclusive.
AGE_EDGES = (0, 30, 50, 65, 80, 100)
AGE_BANDS = ("18-30", "31-50", "51-65", "66-80", "81+")


def recode(
    value: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up a string in a small mapping, returning `default` for null or unmapped values."""
    mapped = try_element_at(constant(dict(mapping), "map<string, string>"), value)
    return coalesce(mapped, lit(default))


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the (low, high] bucket containing the value, or null if out of range."""
    buckets = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *(
            when((value > low) & (value <= high), label)
            for (low, high), label in buckets
        )
    )


def age_band(age: Column) -> Column:
    return bucketize(age, AGE_EDGES, AGE_BANDS)


def contains_any(text: Column, keywords: Collection[str]) -> Column:
    """Check whether the lowercased text contains any keyword as a literal substring."""
    return (
        lower(text).rlike(_build_trie_regex(set(keywords))) if keywords else lit(False)
    )


def _build_trie_regex(words: Collection[str]) -> str:
    """Build a regex matching any of the words, merging common prefixes to reduce backtracking."""
    if "" in words or len(words) == 1:
        return re.escape(min(words))
    branches = (
        re.escape(prefix) + _build_trie_regex([word[1:] for word in group])
        for prefix, group in groupby(sorted(words), key=itemgetter(0))
    )
    return f"(?:{'|'.join(branches)})"


def status_flag(status: Column, keyword_flags: Mapping[str, int]) -> Column:
    """Return the flag of the first listed keyword found in the lowercased status, or null."""
    matches = (
        when(contains_any(status, [word]), flag) for word, flag in keyword_flags.items()
    )
    return coalesce(*matches)
