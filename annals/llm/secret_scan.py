"""Detect and redact credentials using known patterns and Shannon entropy."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from annals.llm.expressions import let, extract_matches, running_totals, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format: a regex whose ``group`` must match at least ``least_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from ``alphabet``.

    A run is a secret if any ``window`` consecutive characters have an entropy of at least
    ``least_bits`` bits per character.
    """

    kind: str
    alphabet: str
    window: int
    least_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Over 24 characters, entropy is about 3.5 bits per character for random hex and 4.2 for Base64.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", string.hexdigits, window=24, least_bits=3.0),
    CharacterClass(
        "random_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        least_bits=4.0,
    ),
)

# High-entropy false positives: numbers, words and paths, UUIDs, sequential characters, and
# placeholders.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-][0-9]*+)++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
)

_EMPTY_SPANS_SQL = "CAST(array() AS ARRAY<STRUCT<start: BIGINT, rank: INT, end: BIGINT, kind: STRING>>)"


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) in code points, end exclusive.

    Each pattern in ``shapes`` reports the full span of its leftmost non-overlapping matches. Each
    character class reports its high-entropy runs, unless they contain a match for a pattern in
    ``allowed``. The allowlist never suppresses matches from ``shapes``. Spans of different kinds
    may overlap; they are sorted by start, then by the order in which the kinds are listed.

    Rows are scanned independently without a shuffle, so ids, duplicate rows and empty input need no
    special handling. Null or empty text has no secrets, and long texts are never truncated.
    """

    def find_spans(text: Column) -> Column:
        detections = [(rule.kind, _find_pattern_secrets(text, rule)) for rule in shapes]
        detections += [
            (rule.kind, _find_high_entropy_runs(text, rule, allowed))
            for rule in classes
        ]
        ranked = [
            _to_ranked_spans(hits, kind, rank)
            for rank, (kind, hits) in enumerate(detections)
        ]
        return transform(
            sort_array(concat(expr(_EMPTY_SPANS_SQL), *ranked)),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return docs.withColumn("secrets", let(text_or_empty(), find_spans))


def redact_secrets(scanned: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace each range of ``text`` covered by the spans in ``secrets`` with ``marker``.

    Overlapping or adjacent spans share one marker. Null text and text without secrets are unchanged.
    """
    secrets = col("secrets")
    boundaries = flatten(
        transform(
            secrets,
            lambda span: array(
                _span_boundary(span["start"], -1), _span_boundary(span["end"], 1)
            ),
        )
    )

    def get_unredacted_parts(sorted_bounds: Column, characters: Column) -> Column:
        def get_part_after(depth: Column, i: Column) -> Column:
            start = sorted_bounds[i]["at"]
            end = coalesce(get(sorted_bounds, i + 1)["at"], size(characters))
            return when(depth == 0, _slice_text(characters, start, end))

        prefix = _slice_text(characters, lit(0), sorted_bounds[0]["at"])
        return array_prepend(
            transform(running_totals(sorted_bounds["step"]), get_part_after), prefix
        )

    unredacted_parts = let(
        sort_array(boundaries),
        lambda bounds: let(
            split("text", ""), lambda chars: get_unredacted_parts(bounds, chars)
        ),
    )
    redacted = when(size(secrets) > 0, array_join(unredacted_parts, marker))
    return scanned.withColumn("text", redacted.otherwise(col("text")))


def peak_entropy(
    run: Column, char_class: CharacterClass, stop_threshold: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``run``.

    For a window of ``w`` characters with counts ``c``, entropy is ``log2(w) - sum(c * log2(c)) / w``.
    Each step changes only two counts, so the sum is updated incrementally. The search stops at the
    first window that reaches ``stop_threshold``.
    """
    window = char_class.window
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    term_deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def to_entropy(term_sum: Column) -> Column:
        return math.log2(window) - term_sum / window

    def make_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), term_sum.alias("mass"), min_sum.alias("least")
        )

    def find_min_sum(symbols: Column) -> Column:
        def advance_window(acc: Column, position: Column) -> Column:
            incoming = symbols[position]
            outgoing = get(symbols, position - window)
            was_full = position >= window
            decrement = when(
                was_full, term_deltas[acc["counts"][outgoing] - 1]
            ).otherwise(0.0)

            def add_incoming(counts: Column) -> Column:
                term_sum = acc["mass"] - decrement + term_deltas[counts[incoming]]
                min_sum = least(acc["least"], when(position >= window - 1, term_sum))
                return make_state(_update_count(counts, incoming, 1), term_sum, min_sum)

            decremented_counts = when(
                was_full, _update_count(acc["counts"], outgoing, -1)
            )
            next_state = let(decremented_counts.otherwise(acc["counts"]), add_incoming)
            return when(to_entropy(acc["least"]) >= stop_threshold, acc).otherwise(
                next_state
            )

        initial = make_state(
            lit([0] * len(char_class.alphabet)), lit(0.0), lit(terms[window])
        )
        return aggregate(sequence(lit(0), size(symbols) - 1), initial, advance_window)[
            "least"
        ]

    indices = transform(
        split(run, ""), lambda char: F.position(char, lit(char_class.alphabet)) - 1
    )
    return to_entropy(let(indices, find_min_sum))


def _find_pattern_secrets(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(hit: Column) -> Column:
        value = regexp_extract(hit["match"], rule.pattern, rule.group)
        return length(value) >= rule.least_length

    return F.filter(_locate_matches(text, rule.pattern), meets_min_length)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allowed: Sequence[str]
) -> Column:
    charset = "".join(f"\\x{{{ord(char):x}}}" for char in char_class.alphabet)
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"
    threshold = char_class.least_bits - 1e-9

    def is_secret(hit: Column) -> Column:
        run = hit["match"]
        # A window's entropy cannot exceed log2 of the run's distinct character count.
        is_candidate = log2(size(array_distinct(split(run, "")))) >= threshold
        return (
            ~run.rlike(allowlist_regex)
            & is_candidate
            & (peak_entropy(run, char_class, threshold) >= threshold)
        )

    return F.filter(
        _locate_matches(text, f"(?<![{charset}])[{charset}]{{{char_class.window},}}"),
        is_secret,
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return regex matches with end offsets, computed from cumulative match and gap lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(size(matches) > 0, running_totals(strides)).otherwise(array())
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("match"), end.alias("end")),
        )

    return let(extract_matches(text, pattern), add_end_offsets)


def _to_ranked_spans(hits: Column, kind: str, rank: int) -> Column:
    return transform(
        hits,
        lambda hit: struct(
            (hit["end"] - length(hit["match"])).alias("start"),
            lit(rank).alias("rank"),
            hit["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _update_count(counts: Column, symbol: Column, delta: int) -> Column:
    before = F.slice(counts, 1, symbol)
    after = F.slice(counts, symbol + 2, size(counts))
    return concat(before, array(counts[symbol] + delta), after)


def _span_boundary(position: Column, step: int) -> Column:
    return struct(position.cast("int").alias("at"), lit(step).alias("step"))


def _slice_text(characters: Column, start: Column, end: Column) -> Column:
    """Extract a substring in time proportional to its length rather than the full text's."""
    selected = transform(
        sequence(start, end - 1), lambda position: characters[position]
    )
    return when(start < end, array_join(selected, "")).otherwise("")
