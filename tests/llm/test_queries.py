"""Test the corpus queries on the sample tables against SQL, brute force and held-out labels."""

from collections import Counter
from hashlib import sha256
from itertools import cycle
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest

from annals.llm import queries, statements
from tests.llm import support
from tests.support import bag


def table(data_dir, name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["urls", "contamination", "archive"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert bag(result_df) == bag(expected)


def test_repeated_passages(spark, small_dir):
    rows = table(small_dir, "documents", "doc_id", "text")
    sizes = [len(text.encode()) for _, text in rows]
    assert bag(queries.repeated_passages(spark, small_dir)) == bag(
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for size, (doc_id, spans, remaining) in zip(
            sizes, support.remove_repeats_brute_force(rows)
        )
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(table(sample_dir, "documents", "doc_id", "lang"))
    actual = queries.document_languages(spark, sample_dir).collect()
    assert len(actual) == len(labels)
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in actual if row.held_out)
        > 0.98
    )


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    actual = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    assert (
        mean(
            row.predicted == labels[row.doc_id]
            for row in actual
            if row.doc_id in labels
        )
        > 0.95
    )


def test_secret_spans(spark, sample_dir):
    texts = dict(table(sample_dir, "documents", "doc_id", "text"))
    for row in queries.secret_spans(spark, sample_dir).collect():
        spans = support.known_secrets(texts.pop(row.doc_id))
        span_strings, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert all(
            row[f"n_{kind}"] == kind_counts[kind]
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(","))
    assert not texts


def test_quality_verdicts(spark, sample_dir):
    rows = table(sample_dir, "documents", "doc_id", "text")
    labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    assert bag(row[:6] for row in actual) == bag(
        (n, *support.base_counts(text)) for n, text in rows
    )
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert mean(row.kept == labels[row.doc_id] for row in eval_rows) > 0.97


def test_source_mix(spark, sample_dir):
    rows = table(sample_dir, "documents", "doc_id", "text", "source")
    actual_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()
    }
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(support.split_words(text))
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    for source, target in support.redistribute_targets(sizes, weights).items():
        source_rows = [
            actual_by_id[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_near_duplicate_clusters(spark, small_dir):
    expected = support.near_duplicate_clusters(
        table(small_dir, "documents", "doc_id", "text")
    )
    result_df = queries.near_duplicate_classes(spark, small_dir)
    assert bag(result_df.select("doc_id", "class_id")) == bag(expected.items())
