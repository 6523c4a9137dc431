"""Test counts, language profiles and distances against pure-Python reference implementations."""

import math
import random
from collections import Counter

import pytest

from annals.llm.quality_rules import (
    LanguageProfile,
    apply_quality_rules,
    fit_language_profiles,
)
from tests.llm.support import (
    assert_helper_columns_unchanged,
    assert_no_slow_operators,
    base_counts,
    make_documents,
    generate_text,
    with_helper_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CORPUS = [
    (n, generate_text(n, 200, lang), lang)
    for lang in ("north", "east")
    for n in range(20)
]


def run_quality_rules(spark, rows, profiles):
    docs = make_documents(spark, [(None, *row) for row in rows], "lang STRING")
    return apply_quality_rules(with_helper_columns(docs), profiles)


@pytest.fixture(scope="module")
def references(spark):
    edge_cases = [
        (1, None, "north"),
        (2, "", "void"),
        (3, "1 2 3", "digits"),
        (4, "a b", None),
    ]
    outliers = [(5, "|" * 100_000, "east")]
    return fit_language_profiles(
        make_documents(spark, CORPUS + edge_cases + outliers, "lang STRING"),
        common_words=10,
    )


def test_profiles_use_all_words_and_are_robust_to_outliers(references):
    east, north = references
    counts = Counter(
        word for _, text, lang in CORPUS if lang == "north" for word in text.split()
    )
    top_words = sorted(
        filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
    )[:10]
    assert (north.lang, north.words) == ("north", top_words)
    assert north.word_shares == pytest.approx(
        [counts[word] / counts.total() for word in top_words]
    )
    assert east.class_shares[-1] == 0 and sum(east.class_shares) == pytest.approx(1)


def test_counts_match_reference_on_random_and_edge_case_texts(spark, references):
    rng = random.Random(7)
    fragments = [
        "a",
        "b",
        "a b",
        "1",
        "😀#",
        "<é>",
        "\x01",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(250)]
    texts += [
        None,
        " \n \n",
        "a a a a",
        "a a a a",
        generate_text(1, 100_000),
        "x y z " * 40,
    ]
    result_df = run_quality_rules(
        spark, [(text, "north") for text in texts], references
    )
    actual = result_df.collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == list(
        map(base_counts, texts)
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        assert (row.class_distance is None) == (row.n_words < 50)
    assert_helper_columns_unchanged(actual)
    assert_no_slow_operators(result_df)


def test_distances_match_manual_calculation(spark):
    def jensen_shannon_distance(p, q):
        kl_terms = (
            a * math.log2(2 * a / (a + b)) for a, b in [*zip(p, q), *zip(q, p)] if a
        )
        return math.sqrt(sum(kl_terms) / 2)

    profile = LanguageProfile("x", [0.8, 0.2, 0, 0, 0, 0], ["ab", "cd"], [0.25, 0.25])
    (row,) = run_quality_rules(spark, [("ab Z.7| " * 30, "x")], [profile]).collect()
    class_shares = [n / 8 for n in (2, 2, 1, 1, 1, 1)]
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance(class_shares, profile.class_shares)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([0.5, 0, 0.5], [0.25, 0.25, 0.5])
    )


def test_accepts_prose_and_rejects_low_quality_text(spark, references):
    text = generate_text("new", 400)
    langs = ("north", None, "other")
    valid_rows = [
        (generate_text(f"new{n}", 50 + n), lang) for n in range(20) for lang in langs
    ]
    # Deliberately corrupted or mislabelled texts.
    invalid_rows = [
        (text.upper(), "north"),
        (text.replace(" ", " | "), None),
        (text.replace(" ", "*** "), "north"),
        (" ".join(word for word in text.split() if len(word) > 5), "north"),
        (text, "east"),
    ]
    actual = run_quality_rules(spark, valid_rows + invalid_rows, references).collect()
    assert [row.kept for row in actual] == [True] * len(valid_rows) + [False] * len(
        invalid_rows
    )
    assert not any(row.base_failed for row in actual)


def test_empty_tables(spark, references):
    assert fit_language_profiles(make_documents(spark, [], "lang STRING")) == []
    assert run_quality_rules(spark, [], references).collect() == []
    (row,) = run_quality_rules(spark, [(generate_text(1, 60), "north")], []).collect()
    assert (row.kept, row.class_distance, row.word_distance) == (True, None, None)
