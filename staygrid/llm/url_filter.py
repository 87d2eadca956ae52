"""URL filtering with allow and block rules, each indexed by its rarest literal token.

A blocklist may contain millions of rules, too many to test against every URL. A rule can only match
a URL that contains all of the rule's complete tokens, so each rule is indexed by the token that
occurs in the fewest URLs. URLs are joined to this index on token, and only the candidate rules have
their regex evaluated. Rules are stored in a DataFrame, and all processing stays in the JVM.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"

# An alphanumeric sequence in a rule is a complete token only if a URL cannot extend it. It must not
# be adjacent to a wildcard or end the path, since the path /en/1 also matches /en/12.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"

# Added to every URL's tokens, and used as the join key for rules with no complete token.
_WILDCARD_TOKEN = ""


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page by URL, returning (id, url, host, path, rule, verdict).

    The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased.
    The path follows, up to "?" or "#". Both are empty if the URL is null or has no "://".

    `rules` has the columns `rule`, a host and path such as "example.org/en/", and `verdict`, either
    allow or block. A rule matches its host and all subdomains, with its path as a prefix. "*"
    matches any characters within the host or the path, and a trailing "$" anchors the path's end.
    The longest matching rule takes precedence, with block preferred over allow on ties. If no rule
    matches, `rule` is null and `verdict` is `default`. Rules with a null field are ignored.

    Returns one row per distinct (id, URL) pair, including nulls. Other columns are ignored. URLs
    are never truncated, and empty input produces an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    url = coalesce(url_col, lit(""))
    parsed_urls = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host_and_path = concat("host", "path")
    tokens = array_union(
        regexp_extract_all(host_and_path, lit(_TOKEN_PATTERN), 0),
        array(lit(_WILDCARD_TOKEN)),
    )
    url_tokens = parsed_urls.withColumn("token", explode(tokens))

    rule_index = save_step(
        index_rules(rules, url_tokens.groupBy("token").agg(count("*").alias("n_urls")))
    )
    candidates = salted_join(
        url_tokens, rule_index, "token", struct("id", "url"), "left"
    )
    matched_rule = when(
        rlike(host_and_path, "regex"),
        struct(length("rule").alias("length"), "verdict", "rule"),
    )
    return (
        candidates.groupBy(parsed_urls.columns)
        .agg(F.max(matched_rule).alias("winner"))
        .select(
            col("id").alias(id_col),
            col("url").alias(url_col),
            "host",
            "path",
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each distinct rule by its rarest token, returning (token, rule, verdict, regex).

    `token_counts` provides the number of URLs (`n_urls`) containing each `token`. Ties between
    equally rare tokens are broken by choosing the longest.
    """
    error_message = concat(lit("A verdict must be allow or block, not "), "verdict")
    valid_verdict = when(col("verdict").isin(*VERDICTS), col("verdict"))
    unanchored_rule = regexp_replace("rule", r"\$\z", "")
    parsed_rules = rules.filter("rule IS NOT NULL AND verdict IS NOT NULL").select(
        "rule",
        valid_verdict.otherwise(raise_error(error_message)).alias("verdict"),
        _lower_ascii(substring_index(unanchored_rule, "/", 1)).alias("host"),
        regexp_extract(unanchored_rule, r"(?s)/.*", 0).alias("path"),
    )
    end_anchor = when(col("rule").endswith("$"), r"\z").when(
        col("path") == "", r"(?:/|\z)"
    )
    subdomain = lit(r"(?s)\A(?:[^/]*\.)?")
    regex = concat_ws(
        "",
        subdomain,
        _wildcard_to_regex("host", "[^/]*"),
        _wildcard_to_regex("path", ".*"),
        end_anchor,
    )
    terminated_rule = concat_ws("", "host", "path", when(end_anchor.isNotNull(), "/"))
    rule_tokens = parsed_rules.select(
        "rule",
        "verdict",
        regex.alias("regex"),
        explode_outer(
            regexp_extract_all(terminated_rule, lit(_WHOLE_TOKEN_PATTERN), 0)
        ).alias("token"),
    ).fillna(_WILDCARD_TOKEN, "token")
    sort_key = struct(zeroifnull("n_urls"), -length("token"), "token")
    return (
        salted_join(rule_tokens, token_counts, "token", "rule", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(min_by("token", sort_key).alias("token"))
        .select("token", "rule", "verdict", "regex")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _wildcard_to_regex(pattern_col: str, wildcard_regex: str) -> Column:
    """Replace "*" with `wildcard_regex` and escape all other punctuation."""
    escaped = regexp_replace(pattern_col, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
