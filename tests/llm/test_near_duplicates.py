"""Test signatures against exact similarity, and clusters against an all-pairs comparison."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from annals.llm.probminhash import (
    ShingleBagBatch,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from tests.llm.support import (
    assert_helper_columns_unchanged,
    make_documents,
    replace_random_words,
    near_duplicate_clusters,
    probability_jaccard,
    generate_text,
    shingle_counts,
    with_helper_columns,
)
from tests.support import bag, physical_plan

REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "A\n", "ééééé\t "]), max_size=60
).map("".join)
LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, " \n"),
    *[(3, "two words")] * 2,
    (3, "TWO  words"),
    (3, "other words"),
    (None, generate_text("a", 100)),
    (9, replace_random_words(generate_text("a", 100), 1, 1)),
    (None, generate_text("b", 100)),
    (11, LONG_TEXT),
    (10, replace_random_words(LONG_TEXT, 1, 50)),
    (12, LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text("other half", 30_000)),
]


@settings(max_examples=150, deadline=None, database=None)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS)
def test_similarity_matches_definition_and_respects_upper_bound(a, b):
    bag_a, bag_b = ShingleBagBatch.of(pa.array([a, b]), 5).split()
    expected = probability_jaccard(shingle_counts(a), shingle_counts(b))
    assert similarity(bag_a, bag_b) == pytest.approx(expected)
    assert similarity_upper_bounds(bag_a, [bag_a, bag_b])[1] >= expected - 1e-9


@pytest.mark.parametrize("refrains", [1, 3, 12])
def test_signature_match_rate_estimates_probability_jaccard(refrains):
    body = generate_text(1, 200)
    prefix = generate_text(2, 30) + " "
    texts = [prefix + body, prefix * refrains + replace_random_words(body, 1, 4)]
    signature_a, signature_b = compute_signatures(
        ShingleBagBatch.of(pa.array(texts), 5), 4096
    )
    expected = probability_jaccard(*map(shingle_counts, texts))
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = ["", "one", generate_text(1, 7), generate_text(2, 3000)]
    batched = compute_signatures(ShingleBagBatch.of(pa.array(texts), 5), 192)
    unbatched = [
        compute_signatures(ShingleBagBatch.of(pa.array([text]), 5), 192)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_with_skewed_buckets(spark):
    template = generate_text("template", 120)
    footer = generate_text("footer", 80)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    # These hash to the hot buckets, but each is a near-duplicate only of its own edited copy.
    outliers = [replace_random_words(template, f"loner{n}", 4) for n in range(40)]
    texts = [
        *[template] * 80,
        *(replace_random_words(template, n, 1 + n % 3) for n in range(80)),
        *outliers,
        *(replace_random_words(text, f"twin{n}", 2) for n, text in enumerate(outliers)),
        *(f"{generate_text(n, 8 + n % 9)} {footer}" for n in range(40)),
        *chain,
    ]
    rows = [(n * 113 % 307, text) for n, text in enumerate(texts)]
    clustered_df = group_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(table_seats=8)
    )
    assert bag(clustered_df.select("doc_id", "class_id")) == bag(
        near_duplicate_clusters(rows).items()
    )


def test_clusters_edge_case_rows(spark):
    actual = group_near_duplicates(
        with_helper_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    expected_clusters = [
        *[(1, 2)] * 2,
        *[(3, 3)] * 3,
        (3, 1),
        (9, 2),
        (9, 2),
        (None, 1),
    ]
    expected_clusters += [(10, 2), (10, 2), (12, 1)]
    assert bag((r.doc_id, r.text, r.class_id, r.class_size) for r in actual) == bag(
        row + cluster for row, cluster in zip(EDGE_CASE_ROWS, expected_clusters)
    )
    assert_helper_columns_unchanged(actual)


def test_keeps_one_row_per_cluster_and_drops_duplicates_before_shuffle(spark):
    docs = with_helper_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert bag([row.doc_id] for row in actual) == bag(
        [n] for n in (1, 3, 3, 9, None, 10, 12)
    )
    assert re.search(
        r"(?s)Join.*Exchange.*WindowGroupLimit[^\n]*Partial",
        physical_plan(deduplicated_df),
    )
    assert_helper_columns_unchanged(actual)


def test_empty_table(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
