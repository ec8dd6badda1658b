"""URL filtering with pattern rules indexed by their rarest literal token, using only DataFrame functions.

A URL can match a rule only if it contains all of the rule's literal tokens, so each rule is indexed by the token
that occurs in the fewest URLs. An equi-join on tokens finds a small set of candidate rules for each URL, and
regular expressions are evaluated only for those candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.rows import ascii_lower, packed, unpack_rows
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.scratch import materialize, transient

RULE_SCHEMA = "pattern string, verdict string, priority int"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Tokens are alphanumeric runs. In a pattern they must not be adjacent to a wildcard; in a URL, "*" is not special.
_URL_TOKEN = r"[A-Za-z0-9]+"
_LITERAL_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_TOKEN_BOUNDARY = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Sentinel token added to every URL. It is the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""
# Matches optional subdomains, then the rule's host anchored at the end of the URL's host, then the rule's path.
_RULE_REGEX = r"(?s)\A(?>(?:[^/]*?\.)??%s(?=/|\z))(?>%s)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule``, and the ``verdict`` to each row.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    extends from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` must follow ``RULE_SCHEMA``. A pattern is a host followed by an optional path starting at the first
    ``/``. It matches that host and its subdomains, with the path matched as a prefix. In either part, ``*`` matches
    any characters and ``^`` matches an alphanumeric token boundary, so ``*^casino^*`` matches any host containing
    that word. Matching rules are ranked by highest priority, then longest pattern, then verdict in descending order
    (``block`` before ``allow``). If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rules with a null pattern or verdict are ignored, and null priorities rank lowest. A rule whose tokens are all
    adjacent to a wildcard is evaluated against every URL, so use such rules sparingly. Duplicate rows get identical
    results. The four output columns overwrite input columns with the same names.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = packed(
        pages, address=F.struct(ascii_lower(host).alias("host"), path.alias("path"))
    )
    matches = _match_rules(parsed.select("address"), rules)
    with_content = parsed.withColumn("content", F.to_json("row"))
    joined = join_dimension(
        with_content, matches, "address", spread_by="content", how="left"
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return unpack_rows(
        joined.select("row", "address.*", "rule", verdict),
        "host",
        "path",
        "rule",
        "verdict",
    )


@transient
def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``verdict`` for each distinct ``address`` that has a match."""
    tokens = _extract_tokens(F.col("address.host"), F.col("address.path"), _URL_TOKEN)
    url_tokens = materialize(addresses.distinct()).select(
        "address", F.explode(tokens).alias("token")
    )
    index = _build_rule_index(rules, url_tokens)
    candidates = join_dimension(
        prefilter_by_keys(url_tokens, index, ["token"]),
        index,
        "token",
        spread_by="address",
    )
    matches = candidates.filter(
        F.regexp_like(F.concat("address.host", "address.path"), "regex")
    )
    best_match = F.max(F.struct("priority", F.length("rule"), "verdict", "rule")).alias(
        "best"
    )
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.verdict")
    )


def _extract_tokens(host: Column, path: Column, token_regex: str) -> Column:
    """Extract the distinct host and path tokens, plus the catch-all token. Path tokens are prefixed with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(token_regex), 0) for part in (host, path)
    )
    prefixed_path_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_distinct(
        F.concat(host_tokens, prefixed_path_tokens, F.array(F.lit(_CATCH_ALL_TOKEN)))
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build each rule's ``regex`` and index the rule by its ``token`` that occurs in the fewest addresses."""
    host = ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", r"(?s)/.*", 0)
    regex = F.format_string(
        _RULE_REGEX, _wildcard_to_regex(host, "[^/]"), _wildcard_to_regex(path, ".")
    )
    literals = _extract_tokens(host, F.concat(path, F.lit("*")), _LITERAL_TOKEN)
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        F.col("pattern").alias("rule"),
        "verdict",
        "priority",
        regex.alias("regex"),
        F.explode(literals).alias("token"),
    )
    rule_tokens = materialize(rule_tokens)
    token_counts = materialize(
        prefilter_by_keys(url_tokens, rule_tokens, ["token"]).groupBy("token").count()
    )
    with_counts = join_dimension(
        rule_tokens, token_counts, "token", spread_by="rule", how="left"
    )
    rarest = F.min_by(
        "token", F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    ).alias("token")
    return materialize(
        with_counts.groupBy("rule", "verdict", "priority", "regex").agg(rarest)
    )


def _wildcard_to_regex(pattern: Column, char_class: str) -> Column:
    """Convert a wildcard pattern to the body of an atomic regex group. Each ``*`` closes one group and opens another.

    The segment after a wildcard is matched only at its first occurrence, since a later match would leave less input
    for the rest of the pattern. Matching is therefore linear in the URL length, whereas backtracking would multiply
    the cost with every wildcard.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
    return F.replace(with_boundaries, F.lit("*"), F.lit(f")(?>{char_class}*?"))
