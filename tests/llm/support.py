"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, physical_plan

SYLLABLES = {
    "north": "sk ar vik holm en fj ord ul sten gar by".split(),
    "south": "la mi co ra ción do ñe te bo ia que".split(),
    "east": "ка ро ми ст вен ло да ну шко ти".split(),
}
# Names that operators use for helper columns.
HELPER_COLUMNS = (
    "key _key _fact _fields _quota _rank row node label bucket block count rank".split()
)


def generate_text(seed: object, num_words: int, lang: str = "north") -> str:
    """Generate sentences in a synthetic language where a third of the words are short and common."""
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 3, 4))))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(f"{seed}")
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return make_df(
        spark,
        rows,
        "doc_id BIGINT, text STRING" + (extra_schema and f", {extra_schema}"),
    )


def with_helper_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in [*HELPER_COLUMNS, "a.b"]})


def assert_helper_columns_unchanged(rows: Iterable) -> None:
    assert all(row[name] == "mine" for row in rows for name in [*HELPER_COLUMNS, "a.b"])


def assert_no_slow_operators(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_counts(text: str | None) -> Counter:
    words = split_words(text and text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def probability_jaccard(x: Counter, y: Counter) -> float:
    """Compute probability Jaccard similarity from its definition, grouping shingles by count pair."""
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in count_pairs.items())
        for (a, b), n in count_pairs.items()
        if a and b
    )


def near_duplicate_clusters(rows: Iterable[tuple[int, str | None]]) -> dict[int, int]:
    """Map each document id to the minimum id in its cluster, using all-pairs comparison."""
    shingles = {doc_id: shingle_counts(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if clusters[a] == clusters[b] or shingles[a].keys().isdisjoint(shingles[b]):
            continue
        if probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9:
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def remove_repeats_brute_force(rows: Iterable[tuple], window: int = 50) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) per row, using an index of all byte windows."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for offset in range(len(content) - window + 1):
            first_doc_ids.setdefault(content[offset : offset + window], doc_id)
    results = []
    for doc_id, content in contents:
        mask = bytearray(len(content))
        for offset in range(len(content) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[content[offset : offset + window]] < doc_id
            ):
                mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, removed in zip(content, mask) if not removed),
            )
        )
    return results


def base_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the three known secret patterns."""
    keywords = "password|passwd|secret|token|api_?key"
    patterns = [
        (
            "assign",
            rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def redistribute_targets(sizes: dict, weights: dict, budget: float = 1.0) -> dict:
    """Cap each target at 3x its source size, redistributing the excess until none exceeds its cap."""
    capped: dict = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        uncapped = {
            s: remaining * weights[s] / (total_weight or 1)
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s]
                for s, target in uncapped.items()
                if target > 3 * sizes[s]
            }
        ):
            return capped | uncapped
        capped |= newly_capped
