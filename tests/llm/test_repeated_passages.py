"""Tests for suffix sorting and repeated passage removal against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm.repeated_passages import remove_repeated_passages
from annals.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, iter_sorted_buckets
from tests.llm.support import (
    assert_helper_columns_unchanged,
    make_documents,
    replace_random_words,
    generate_text,
    with_helper_columns,
    remove_repeats_brute_force,
)
from tests.support import bag


def suffix_array(
    text: bytes, depth: int, step: int = 1, bucket_size: int = 16
) -> list[list[int]]:
    starts = np.arange(0, len(text), step)
    buckets = iter_sorted_buckets(
        np.frombuffer(text, np.uint8), starts, depth, bucket_size
    )
    return [bucket.tolist() for bucket in buckets]


def assert_matches_brute_force(actual_rows, input_rows, window=50):
    results = [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in actual_rows
    ]
    assert bag(results) == bag(remove_repeats_brute_force(input_rows, window))


def test_difference_cover_covers_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.tuples(st.text("abé", max_size=7), st.integers(1, 40)), max_size=6))
def test_builds_full_suffix_array_for_repetitive_text(runs):
    text = "".join(unit * repeats for unit, repeats in runs).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert sum(suffix_array(text, depth=len(text)), []) == expected


def test_sorts_sparse_suffixes_to_given_depth_in_small_buckets():
    passage = random.Random(1).randbytes(70)
    text = b"".join(passage[: 30 + n] + bytes([n % 3]) for n in range(40))
    buckets = suffix_array(text, depth=50, step=3, bucket_size=50)
    starts = sum(buckets, [])
    prefixes = [text[start : start + 50].ljust(50, b"\0") for start in starts]
    assert prefixes == sorted(prefixes)
    assert sorted(starts) == list(range(0, len(text), 3))
    assert max(map(len, buckets)) < 100


def test_removes_50_byte_repeat_and_keeps_49_byte_repeat(spark):
    shared = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWX"
    rows = [(1, f"1{shared}1"), (2, f"22{shared}2"), (3, f"3{shared[1:]}3")]
    actual = (
        remove_repeated_passages(make_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_spans for row in actual] == [[], [(2, 52)], []]
    assert [bytes(row.kept).decode() for row in actual] == [
        rows[0][1],
        "222",
        rows[2][1],
    ]


def test_handles_edge_case_rows(spark):
    a, b, c = (generate_text(seed, 40, "east") for seed in "abc")
    long_text = generate_text("long", 40_000)
    rows = [
        (-5, a),
        (1, None),
        (2, ""),
        (None, a + b),
        (3, b + b),
        (4, a[:60]),
        (5, a[60:] + c),
        (5, a[60:] + c),
        (5, c + "\0" * 80 + b),
        (6, "\0" * 200),
        (7, long_text),
        (2**40, replace_random_words(long_text, 1, 30)),
    ]
    actual = remove_repeated_passages(
        with_helper_columns(make_documents(spark, rows))
    ).collect()
    assert_matches_brute_force(actual, rows)
    assert_helper_columns_unchanged(actual)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "crowded_from"), [(50, 5), (11, 10_000)])
def test_removes_boilerplate_across_batch_boundaries(
    spark, setting, window, crowded_from
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    footer = generate_text("footer", 14)
    rows = [
        (n * 37 % 211, f"{generate_text(n // 2, 4)} {footer[n % 9 :]}{'=' * n}")
        for n in range(150)
    ]
    result_df = remove_repeated_passages(
        make_documents(spark, rows), window, 1, crowded_from
    )
    assert_matches_brute_force(result_df.collect(), rows, window)


def test_handles_anchor_skew_from_long_periodic_text(spark):
    rows = [
        (n * 5 % 7, f"{generate_text(n, 9)} {'buy now ' * (300 + n)}{'-' * 2000}")
        for n in range(7)
    ]
    result_df = remove_repeated_passages(make_documents(spark, rows), crowded_from=30)
    assert_matches_brute_force(result_df.collect(), rows)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
