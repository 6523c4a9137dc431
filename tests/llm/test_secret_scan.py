"""Tests for secret spans against Python regexes and for entropy against the Shannon formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from annals.llm.secret_scan import (
    CHARACTER_CLASSES,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    assert_helper_columns_unchanged,
    assert_no_slow_operators,
    make_documents,
    known_secrets,
    generate_text,
    with_helper_columns,
)

# All credentials in this file are fake test values.
HEX_TOKEN = "9f86d081884c7d659a2feaa0c55ad015"
ACCESS_KEY = "AKIA" + "MADEUP" * 3
HIGH_ENTROPY_TOKEN = "q7Zt3LmW9xKp2VbN8cRy5HdJ4sGf"


def spans(spark, texts, **options):
    rows = scan_secrets(make_documents(spark, enumerate(texts)), **options).collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def test_detects_known_patterns_with_code_point_offsets(spark):
    parts = [
        *("Token", "API_KEY", "passwd", "toKen", "=", ": ", '"', " ", "\n", "😀", "é"),
        *("short", "longer.value", "AKIA", ACCESS_KEY, HEX_TOKEN, HEX_TOKEN[:23]),
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    expected = list(map(known_secrets, texts))
    assert spans(spark, texts, classes=()) == expected
    assert {kind for matches in expected for kind, _, _ in matches} == {
        "assign",
        "access",
        "hex",
    }


def test_too_short_match_still_consumes_input(spark):
    assert spans(spark, ["secret:token:abcdefgh", "token:abcdefgh"]) == [
        [],
        [("assign", 0, 14)],
    ]


@pytest.mark.parametrize("kind", CHARACTER_CLASSES, ids=lambda kind: kind.kind)
def test_peak_entropy_equals_max_over_sliding_windows(spark, kind):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(6)
    tokens = ["".join(rng.choices(kind.alphabet[-n:], k=23 + n)) for n in range(1, 70)]
    actual = (
        make_documents(spark, enumerate(tokens))
        .select(peak_entropy(col("text"), kind))
        .collect()
    )
    expected = [
        max(entropy(token[i : i + 24]) for i in range(len(token) - 23))
        for token in tokens
    ]
    assert [peak for (peak,) in actual] == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    non_secrets = [
        "The-quick-brown-fox-jumps-over-the-lazy-dog",
        "123e4567-e89b-12d3-a456-426614174000",
        "3141592653589793238462643383279502",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        generate_text(1, 500),
    ]
    padded_token = "z" * 40 + HIGH_ENTROPY_TOKEN + "z" * 40
    actual = spans(
        spark,
        [f"é {HIGH_ENTROPY_TOKEN}.", padded_token, HEX_TOKEN.upper(), *non_secrets],
        shapes=(),
    )
    assert actual[:2] == [[("random_base64", 2, 30)], [("random_base64", 0, 108)]]
    assert actual[2] == [("random_hex", 0, 32)]
    assert actual[3:] == [[]] * len(non_secrets)
    assert spans(spark, non_secrets[:1], allowed=()) == [[("random_base64", 0, 43)]]
    assert spans(spark, [HEX_TOKEN], allowed=["."]) == [[("hex", 0, 32)]]


def test_redacts_edge_case_rows(spark):
    filler = generate_text(2, 30, "east")
    cases = [
        (None, None),
        ("", ""),
        (HEX_TOKEN, "[SECRET]"),
        (
            "z" * 300_000 + " " + HIGH_ENTROPY_TOKEN * 10_000,
            "z" * 300_000 + " [SECRET]",
        ),
        *[(f'😀 token = "{HEX_TOKEN}" and {ACCESS_KEY}!', '😀 [SECRET]" and [SECRET]!')]
        * 2,
        (f"{filler} password=hunter22 " * 2000, f"{filler} [SECRET] " * 2000),
    ]
    docs_df = with_helper_columns(
        make_documents(spark, [(None, text) for text, _ in cases])
    )
    redacted_df = redact_secrets(scan_secrets(docs_df))
    actual = redacted_df.collect()
    assert [row.text for row in actual] == [expected for _, expected in cases]
    assert list(map(tuple, actual[-1].secrets)) == known_secrets(cases[-1][0])
    assert_helper_columns_unchanged(actual)
    assert_no_slow_operators(redacted_df)


def test_handles_empty_input(spark):
    assert redact_secrets(scan_secrets(make_documents(spark, []))).collect() == []
