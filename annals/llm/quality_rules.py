"""Rule-based quality filtering on length, repetition and divergence from a language profile.

Prose in a given language has a typical distribution of letters, whitespace and punctuation, and
typical frequencies for its most common words. Menus, all-caps text, symbol-heavy text and word
lists deviate from these. Both histograms of a text are compared with its language profile using
the Jensen-Shannon distance, which ranges from 0 to 1.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    isnull,
    length,
    lit,
    log2,
    median,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from annals.llm.expressions import WHITE_SPACE, let, total, text_or_empty, split_words
from annals.llm.frames import collect_at_most, with_struct_fields

# Lowercase and caseless letters, whitespace, uppercase letters, prose punctuation, and digits. All
# other characters fall into an implicit final class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\s\p{Z}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
    r"\p{N}+",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"

_LANGUAGE_PROFILES_SCHEMA = (
    "ARRAY<STRUCT<lang: STRING, class_shares: ARRAY<DOUBLE>,"
    " words: ARRAY<STRING>, word_shares: ARRAY<DOUBLE>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of a language's character classes and most common words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet. Histograms are unreliable below ``least_words`` words."""

    least_words: int = 50
    repeated_percent: int = 50
    class_distance: float = 0.17
    word_distance: float = 0.25


def fit_language_profiles(
    docs: DataFrame, common_words: int = 32, max_languages: int = 1024
) -> list[LanguageProfile]:
    """Fit a profile for each non-null ``lang`` that has alphabetic words, using all its documents.

    A character class's frequency is its median across texts, which is robust to junk and
    duplicates. Frequencies are rounded first, so each median needs only about a thousand counters
    regardless of data size. Raises an error if there are more than ``max_languages`` languages.
    """
    texts = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL AND text != ''")
    medians = (
        median(F.round(col("shares")[i], 3)) for i in range(len(CHARACTER_CLASSES) + 1)
    )
    class_shares = (
        texts.select("lang", _class_shares(col("text")).alias("shares"))
        .groupBy("lang")
        .agg(let(array(*medians), _normalize).alias("class_shares"))
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), asc_nulls_first("word"))
    vocabulary = (
        texts.select("lang", split_words(col("text")).alias("words"))
        # A null sentinel carries each text's word count, so it sums to the language's total.
        .selectExpr(
            "lang", "size(words) AS size", "array_append(words, string(NULL)) AS words"
        )
        .selectExpr("lang", "size", "explode_outer(words) AS word")
        .groupBy("lang", "word")
        .agg(expr("sum(IF(word IS NULL, size, 1)) AS n"))
        .withColumn(
            "n", when(isnull("word") | col("word").rlike(r"^\p{L}+\z"), col("n"))
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= common_words + 1)
        .filter("n IS NOT NULL")
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "n"))).alias("top"))
        .filter("size(top) > 1")
        .selectExpr(
            "lang",
            "slice(top.word, 2, size(top)) AS words",
            "transform(slice(top.n, 2, size(top)), n -> n / top[0].n) AS word_shares",
        )
    )
    rows = collect_at_most(
        class_shares.join(vocabulary, "lang"), max_languages, "languages"
    )
    return sorted(
        (LanguageProfile(**row) for row in rows), key=lambda profile: profile.lang
    )


def apply_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each text's counts, its distances from its language profile, and a ``kept`` flag.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a repeated trigram). A text is ``base_failed`` if it is too short or too repetitive.
    Otherwise it is kept if ``class_distance`` and ``word_distance`` are within the thresholds,
    which are relaxed for short texts to allow for sampling noise.

    A text whose ``lang`` is null or has no profile is compared with the nearest profile. With no
    profiles, the distances are null and only the base rules apply; they are also null for texts
    that are too short. Null text is treated as empty, and long texts are not truncated. Rows are
    evaluated independently, so ids, duplicate rows and empty input need no special handling.
    """
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _repeated_words(words),
        }
        has_min_words = size(words) >= max(thresholds.least_words, 1)
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            when(has_min_words, _divergences(text, words, profiles)).alias("from"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        divergence = metrics["from"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > thresholds.repeated_percent * n_words
        )
        base_failed = (n_words < thresholds.least_words) | is_repetitive
        class_margin = _sampling_noise_margin(lit(len(CHARACTER_CLASSES)), length(text))
        word_margin = _sampling_noise_margin(divergence["n_common"], n_words)
        is_outlier = (
            divergence["classes"] > thresholds.class_distance**2 + class_margin
        ) | (divergence["words"] > thresholds.word_distance**2 + word_margin)
        return (
            metrics.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & ~coalesce(is_outlier, lit(False)))
            .withField("class_distance", sqrt(divergence["classes"]))
            .withField("word_distance", sqrt(divergence["words"]))
            .dropFields("from")
        )

    return with_struct_fields(
        docs, let(let(split_words(text), compute_metrics), apply_thresholds)
    )


def jensen_shannon_divergence(shares: Column, other_shares: Column) -> Column:
    """Compute the Jensen-Shannon divergence (squared distance) of two distributions, in bits."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (prob + other_prob))).otherwise(
            0.0
        )

    terms = zip_with(
        shares, other_shares, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
    )
    return greatest(total(terms, "double"), lit(0.0))


def _sampling_noise_margin(degrees_of_freedom: Column, sample_size: Column) -> Column:
    """Return twice the expected divergence between a sample and its source distribution."""
    return degrees_of_freedom / (4 * math.log(2) * greatest(sample_size, lit(1)))


def _divergences(
    text: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """Compute ``classes`` and ``words`` divergences from the matching profile, else the nearest."""
    all_profiles = from_json(
        lit(json.dumps([asdict(p) for p in profiles])), _LANGUAGE_PROFILES_SCHEMA
    )
    matching_profiles = F.filter(
        all_profiles, lambda profile: profile["lang"] == col("lang").cast("string")
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    text_features = struct(
        _class_shares(text).alias("classes"),
        F.filter(words, lambda word: word.isin(vocabulary)).alias("common"),
    )

    def compare(observed: Column, profile: Column) -> Column:
        common_words = observed["common"]
        shares = transform(
            profile["words"],
            lambda word: (size(common_words) - size(array_remove(common_words, word)))
            / size(words),
        )
        expected = _append_remainder(profile["word_shares"])
        return struct(
            jensen_shannon_divergence(let(shares, _append_remainder), expected).alias(
                "words"
            ),
            jensen_shannon_divergence(
                observed["classes"], profile["class_shares"]
            ).alias("classes"),
            size(profile["words"]).alias("n_common"),
        )

    candidates = when(size(matching_profiles) > 0, matching_profiles).otherwise(
        all_profiles
    )
    return let(
        text_features,
        lambda observed: array_min(
            transform(candidates, lambda p: compare(observed, p))
        ),
    )


def _class_shares(text: Column) -> Column:
    """Compute the relative frequency of each character class in ``text``.

    Each class is counted by removing it, which leaves less text for later patterns to scan. ASCII
    lowercase letters and spaces are removed together first, because that takes far fewer matches.
    """

    def count_classes(remaining: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, patterns[0], ""),
            lambda stripped: array_prepend(
                count_classes(stripped, patterns[1:]),
                length(remaining) - length(stripped),
            ),
        )

    def count_with_ascii(remaining: Column) -> Column:
        non_space_length = length(replace(text, lit(" ")))
        ascii_counts = let(
            non_space_length, lambda n: array(n - length(remaining), length(text) - n)
        )
        return zip_with(
            count_classes(remaining, CHARACTER_CLASSES),
            ascii_counts,
            lambda a, b: a + zeroifnull(b),
        )

    return let(let(regexp_replace(text, "[a-z ]+", ""), count_with_ascii), _normalize)


def _normalize(amounts: Column) -> Column:
    denominator = greatest(total(amounts, "double"), lit(1e-9))
    return transform(amounts, lambda amount: amount / denominator)


def _append_remainder(shares: Column) -> Column:
    return array_append(shares, greatest(1 - total(shares, "double"), lit(0.0)))


def _repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, matching by 32-bit hash and then verifying the words."""

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    packed_hashes = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))),
        lambda _, pos: shiftleft(xxhash64(*trigram_at(pos)), 32) + pos,
    )
    candidate_positions = transform(
        _keep_duplicates(packed_hashes, lambda entry: shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"),
    )
    candidate_trigrams = transform(
        candidate_positions,
        lambda pos: struct(
            concat_ws(" ", *trigram_at(pos)).alias("run"), pos.alias("at")
        ),
    )
    starts = _keep_duplicates(candidate_trigrams, lambda entry: entry["run"])["at"]
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + 2))
    )
    return size(array_distinct(covered_positions))


def _keep_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` is not unique. ``key`` must be their leading sort key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), filter_duplicates)
