"""Test mixing targets against iterative redistribution, and sampling thresholds against a full sort."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from annals.llm.mixing import mix_sources, explode_copies
from tests.llm.support import (
    assert_helper_columns_unchanged,
    assert_no_slow_operators,
    make_documents,
    redistribute_targets,
    with_helper_columns,
)
from tests.support import bag

# Keys are in code point order, which differs from both alphabetical and UTF-16 order.
DOCUMENTS_PER_SOURCE = {
    "": 30,
    "B": 6000,
    "a": 200,
    "b": 900,
    "\uff5e": 1,
    "😀": 700,
    None: 400,
}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = Counter(DOCUMENTS_PER_SOURCE).elements()
    rows = [(n, "word " * (1 + n * n % 17), source) for n, source in enumerate(sources)]
    return make_documents(spark, rows, "source STRING")


@pytest.mark.usefixtures("as_if_large")
def test_samples_lowest_hashes_to_best_match_each_source_target(corpus):
    sample_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    mixed_df = mix_sources(
        corpus.withColumn("draw", sample_hash), (5, 2, 1), budgets=(0.3, 1.0, 4.0)
    )
    actual = sorted(mixed_df.collect(), key=lambda row: row.draw)
    assert_no_slow_operators(mixed_df)
    weights = dict(zip(DOCUMENTS_PER_SOURCE, cycle((5, 2, 1))))
    by_budget = {
        budget: [row for row in actual if row.budget == budget]
        for budget in (0.3, 1, 4)
    }
    for budget, rows in by_budget.items():
        sizes = {
            s: sum(len(row.text.split()) for row in rows if row.source == s)
            for s in weights
        }
        for source, target in redistribute_targets(sizes, weights, budget).items():
            source_rows = [row for row in rows if row.source == source]
            assert (source_rows[0].source_size, source_rows[0].target) == (
                sizes[source],
                pytest.approx(target),
            )
            epochs, remainder = divmod(round(target), sizes[source])
            prefix_sums = list(accumulate((row.size for row in source_rows), initial=0))
            cutoff = min(
                range(len(prefix_sums)),
                key=lambda n: (abs(prefix_sums[n] - remainder), -n),
            )
            assert [row.copies for row in source_rows] == [
                epochs + (n < cutoff) for n in range(len(source_rows))
            ]
    assert all(
        a.copies <= b.copies <= c.copies == 3 for a, b, c in zip(*by_budget.values())
    )


def test_mix_respects_named_weights_and_is_deterministic_per_seed(corpus):
    def run_mix(docs, seed):
        return bag(
            explode_copies(mix_sources(docs, {"B": 1, None: 1}, [0.2], seed=seed))
        )

    baseline = run_mix(corpus, 0)
    assert {row[2] for row in baseline} == {"B", None}
    assert baseline == run_mix(corpus.repartition(3), 0) != run_mix(corpus, 1)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        *[(None, "x y", "b")] * 2,
        (3, "w " * 500_000, None),
    ]
    actual = mix_sources(
        with_helper_columns(make_documents(spark, rows, "source STRING")), [1]
    ).collect()
    assert bag(
        (r.doc_id, r.size, r.source_size, r.target, r.copies) for r in actual
    ) == bag(
        [
            (1, 0, 0, 0, 0),
            (2, 0, 0, 0, 0),
            *[(None, 2, 4, 12, 3)] * 2,
            (3, 500_000, 500_000, 499_992, 1),
        ]
    )
    assert_helper_columns_unchanged(actual)


def test_empty_table_and_invalid_weights(corpus):
    assert mix_sources(corpus.limit(0), [1]).collect() == []
    with pytest.raises(ValueError):
        mix_sources(corpus, [1, -1])
