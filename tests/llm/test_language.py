"""Test cross-parsing against substring search, and language identification on held-out texts."""

import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm.language import SuffixAutomaton, identify_languages, fit_language_models
from tests.llm.support import (
    SYLLABLES,
    assert_helper_columns_unchanged,
    make_documents,
    generate_text,
    with_helper_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"north": 60, "south": 6, "east": 12}
    rows = [
        (n, generate_text(n, 90, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    edge_cases = [
        (None, None, "void"),
        (1, "123", "digits"),
        (2, generate_text(0, 9), None),
        rows[0],
    ]
    return make_documents(spark, rows + edge_cases, "lang STRING")


@pytest.fixture(scope="module")
def automata(labelled):
    return fit_language_models(labelled)


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_automaton_finds_longest_matches(reference, text):
    num_phrases, offset = 0, 0
    while offset < len(text):
        offset += (
            max(
                n
                for n in range(len(text) - offset + 1)
                if text[offset : offset + n] in reference
            )
            or 1
        )
        num_phrases += 1
    padded_bytes = np.frombuffer(text.encode().ljust(48, b"\0"), np.uint8)[:, None]
    assert SuffixAutomaton.of("any", reference.encode()).count_phrases(
        padded_bytes
    ) == [num_phrases]


def test_identifies_held_out_texts_in_high_and_low_resource_languages(spark, automata):
    rows = [
        (n, generate_text(f"new{n}", 3 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    actual = identify_languages(
        make_documents(spark, rows, "truth STRING"), automata
    ).collect()
    assert all(row.lang_pred == row.truth and 0.4 < row.score <= 1 for row in actual)


def test_models_are_bounded_and_independent_of_partitioning(labelled, automata):
    assert [automaton.lang for automaton in automata] == ["east", "north", "south"]
    assert fit_language_models(labelled.repartition(5)) == automata
    small_automata = fit_language_models(labelled, excerpts=4, excerpt_chars=20)
    assert max(automaton.length for automaton in small_automata) <= 4 * 41 + 1
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_models(labelled, most_languages=2)


def test_edge_case_rows(spark, automata):
    south = generate_text(1, 30, "south")
    mostly_east = generate_text(2, 300) + " " + generate_text(3, 400_000, "east")
    texts = [
        None,
        "",
        " 12 € …",
        south,
        south,
        south.upper(),
        "中文的文本",
        mostly_east,
    ]
    docs = with_helper_columns(make_documents(spark, [(None, text) for text in texts]))
    actual = identify_languages(
        docs.withColumn("score", docs.key).coalesce(1), automata
    ).collect()
    assert [(row.lang_pred, row.score, row.margin) for row in actual[:3]] == [
        ("und", 0, 0)
    ] * 3
    assert len({(row.lang_pred, row.score) for row in actual[3:6]}) == 1
    assert actual[6].lang_pred in SYLLABLES and actual[6].score < 0.2
    assert actual[7].lang_pred == "east"
    assert_helper_columns_unchanged(actual)


def test_prediction_is_not_biased_toward_short_references(spark, automata):
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=500))
    docs = make_documents(spark, [(1, generate_text("new", 100)), (2, noise)])
    row, _ = identify_languages(
        docs, [SuffixAutomaton.of("rare", b" a "), *automata]
    ).collect()
    assert row.lang_pred == "north"
    assert identify_languages(docs, automata).collect()[1].score < 0.1


def test_tie_resolves_to_first_language(spark):
    tied_automata = [
        SuffixAutomaton.of(lang, b" same words ") for lang in ("first", "second")
    ]
    (row,) = identify_languages(
        make_documents(spark, [(1, "words")]), tied_automata
    ).collect()
    assert (row.lang_pred, row.margin) == ("first", 0)


def test_handles_invalid_utf8(spark, automata):
    # The trailing bytes are deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, 'skarvik holmen ' || string(X'FFC3') AS text"
    )
    assert identify_languages(docs, automata).first().lang_pred == "north"


def test_empty_tables(spark, labelled, automata):
    assert fit_language_models(labelled.limit(0)) == []
    assert (
        identify_languages(make_documents(spark, [(1, "words")]), []).first().lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), automata).collect() == []
