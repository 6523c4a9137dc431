"""Test the containment search against a brute-force comparison of all item-document pairs."""

import re

import pytest

from annals.llm.decontamination import flag_contaminated
from tests.llm.support import (
    assert_helper_columns_unchanged,
    assert_no_slow_operators,
    make_documents,
    replace_random_words,
    generate_text,
    with_helper_columns,
)
from tests.support import bag, make_df

RESULT_COLUMNS = ("doc_id", "contaminated", "n_items", "best_item", "containment")


def make_benchmark(spark, rows):
    return make_df(spark, rows, "item_id BIGINT, text STRING")


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_brute_force_near_threshold_across_item_sizes(spark, threshold):
    prefix = "which of the following is true"
    items = [(n, f"{prefix} {generate_text(n, n * n // 3)}") for n in range(2, 26)]
    rows = [
        (
            100 * n + step,
            f"{generate_text((n, step), 60)} {replace_random_words(text, step, n * step // 5)} {prefix}",
        )
        for n, text in items
        for step in range(6)
    ]
    expected = []
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        containment = {
            n: len(doc_shingles & shingles(item)) / len(shingles(item))
            for n, item in items
        }
        matches = {n: score for n, score in containment.items() if score >= threshold}
        best_item = max(matches, key=matches.get, default=None)
        expected.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                best_item,
                matches.get(best_item, 0.0),
            )
        )
    flagged_df = flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, items), threshold
    )
    assert bag(flagged_df.select(*RESULT_COLUMNS)) == bag(expected)
    assert any(threshold <= row[4] < 1 for row in expected)
    assert_no_slow_operators(flagged_df)


def test_edge_case_rows(spark):
    item = generate_text("item", 14, "east")
    null_id_item = generate_text("unnamed", 20, "south")
    items = [
        (2, item),
        (2, item),
        (1, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    cases = [
        ((1, None), (False, 0, None, 0.0)),
        ((2, ""), (False, 0, None, 0.0)),
        ((3, "too short"), (False, 0, None, 0.0)),
        *[((None, item.upper().replace(" ", ",\n")), (True, 2, 1, 1.0))] * 2,
        ((5, f"{generate_text(5, 150_000)} {null_id_item}"), (True, 1, None, 1.0)),
        ((6, " ".join(item.split()[:12])), (True, 2, 1, 0.8)),
        ((6, " ".join(item.split()[:11] * 3)), (False, 0, None, 0.0)),
    ]
    docs = with_helper_columns(make_documents(spark, [row for row, _ in cases]))
    actual = flag_contaminated(
        docs, with_helper_columns(make_benchmark(spark, items))
    ).collect()
    assert bag([row[name] for name in RESULT_COLUMNS] for row in actual) == bag(
        (row[0], *expected) for row, expected in cases
    )
    assert_helper_columns_unchanged(actual)


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, rows)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(make_documents(spark, rows), make_benchmark(spark, []))
        .first()
        .contaminated
    )
