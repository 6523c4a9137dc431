"""Allow or block pages by matching their URLs against rules.

Testing a million rules against every URL is too expensive, so an inverted index keys each rule by
its literal token that appears in the fewest URLs. URLs are joined to the index on their tokens, and
only the resulting candidate rules have their regular expressions evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from annals.llm.expressions import extract_matches
from annals.llm.frames import enrich_from_lookup, stored
from annals.operators.skew import lookup_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Skip rule tokens next to a wildcard or at the end of the path: they may be part of a longer token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. Rules without a whole token are indexed under it.
_CATCH_ALL_TOKEN = ""
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` based on ``url``.

    ``rules`` has the columns ``verdict`` (allow or block) and ``rule``, a host and path prefix such
    as ``example.org/shop/``. A rule matches that host and its subdomains. A ``*`` matches any
    characters within the host or the path. The longest matching rule takes precedence. Ties prefer
    block over allow, then the first rule in code point order. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    URLs are never truncated, duplicate rows each get a verdict, and either input may be empty.
    Rules that are null or have an unknown verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    join_key = concat("host", "path")
    tokens = parsed_pages.select(join_key.alias("key")).withColumn(
        "token",
        explode(
            array_union(
                extract_matches(col("key"), _TOKEN_PATTERN), lit([_CATCH_ALL_TOKEN])
            )
        ),
    )
    precedence = struct(-length("rule"), col("verdict") != "block", "rule", "verdict")
    best_matches = (
        tokens.join(index_rules(rules, tokens), "token")
        .filter(regexp_like("key", "pattern"))
        .groupBy("key")
        .agg(F.min(precedence).alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
    return enrich_from_lookup(
        parsed_pages,
        join_key,
        best_matches,
        lambda match: {
            "rule": match["rule"],
            "verdict": coalesce(match["verdict"], lit(default)),
        },
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token`` and add its regular expression as ``pattern``.

    ``url_tokens`` has one row per URL and ``token``. The index is materialized so that Spark knows
    its actual size and broadcasts it only if it is small.
    """
    host = _ascii_lower(regexp_extract("rule", r"^[^/]*", 0))
    path = regexp_extract("rule", r"(?s)/.*", 0)
    pattern = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        when(path == "", r"(?:/|\z)").otherwise(
            _wildcard_to_regex(path, wildcard=".*")
        ),
    )
    literals = extract_matches(
        concat(host, when(path == "", "/").otherwise(path)), _WHOLE_TOKEN_PATTERN
    )
    rule_tokens = stored(
        rules.filter(col("rule").isNotNull() & col("verdict").isin(*VERDICTS))
        .select("rule", "verdict", pattern, explode_outer(literals))
        .toDF("rule", "verdict", "pattern", "token")
        .fillna(_CATCH_ALL_TOKEN, "token"),
        "rule_tokens",
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    matched_tokens = lookup_join(
        url_tokens.select("token"), distinct_tokens, ["token"], "left_semi"
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), -length("token"), "token"))[
        "token"
    ]
    return stored(
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(rarest_token.alias("token")),
        "rule_index",
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _wildcard_to_regex(part: Column, wildcard: str) -> Column:
    escaped = regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard))
