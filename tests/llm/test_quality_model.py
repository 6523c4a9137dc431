"""Test the quality classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from annals.llm.quality_model import (
    TrainingConfig,
    hashed_features,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    assert_helper_columns_unchanged,
    make_documents,
    generate_text,
    with_helper_columns,
)
from tests.support import make_df

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=14, steps=1000)


def example(n: int) -> tuple[int, str, int]:
    """Return a (doc_id, text, label) row. Every third text is deliberately corrupted."""
    text = generate_text(n, 20 + n % 50)
    corrupted = text.upper().replace(" ", "!! ") if n % 2 else text.replace(" ", " | ")
    return (n, text, 1) if n % 3 else (n, corrupted, 0)


def train_model(spark, rows, config=SMALL_TRAINING_CONFIG):
    docs = make_documents(spark, rows, "label INT")
    return train_quality_model(docs, docs.drop("text"), config)


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, map(example, range(90)))


def test_held_out_scores_match_labels(spark, model):
    held_out_df = make_documents(spark, map(example, range(1000, 1100)), "label INT")
    assert all(
        abs(row.score - row.label) < 0.2
        for row in score_quality(held_out_df, model).collect()
    )


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    texts = ["", "é", generate_text(1, 9) + " | a | b", "  x\n"]
    scored = score_quality(
        make_documents(spark, enumerate(texts)).coalesce(1), model
    ).collect()
    for text, row in zip(texts, scored):
        features = np.concatenate(
            [indices for indices, _ in hashed_features(pa.array([text]), 14)]
        )
        exp_logits = np.exp(
            model.vectors[features].mean(axis=0) @ model.output + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_edge_case_labels_and_row_order_do_not_affect_model(spark, model):
    rows = [example(n) for n in range(90)]
    edge_cases = [
        (None, "no id", 0),
        (200, "no label", None),
        (201, "another label", 7),
        *rows[:5],
    ]
    docs = make_documents(spark, rows[::-1] + edge_cases, "label INT").repartition(3)
    labels = docs.drop("text").union(
        make_df(spark, [(999, 0)], "doc_id BIGINT, label INT")
    )
    retrained = train_quality_model(
        with_helper_columns(docs), labels, SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.vectors, model.vectors)


@pytest.mark.parametrize("bound", [{"most_examples": 3}, {"most_bytes": 3}])
def test_training_sample_is_bounded(spark, bound):
    rows = [(n, letter, n % 2) for n, letter in enumerate("abcdefghijklmnopqrstuvwxyz")]
    vectors = train_model(spark, rows, TrainingConfig(**bound)).vectors
    word_features, _ = next(
        hashed_features(
            pa.array([text for _, text, _ in rows]), TrainingConfig().hash_bits
        )
    )
    assert vectors[word_features].any(axis=1).sum() == 3


def test_edge_case_rows(spark, model):
    corrupted_tail_text = generate_text(1, 2000) + generate_text(2, 200_000).replace(
        " ", " | "
    )
    rows = [(1, None), (None, ""), (3, corrupted_tail_text), (4, "same"), (4, "same")]
    actual = score_quality(
        with_helper_columns(make_documents(spark, rows)), model
    ).collect()
    assert 0 <= actual[0].score == actual[1].score <= 1
    assert actual[2].score < 0.3
    assert actual[3].score == actual[4].score
    assert_helper_columns_unchanged(actual)


def test_empty_tables(spark, model):
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert (
        score_quality(make_documents(spark, [(1, "text")]), train_model(spark, []))
        .first()
        .score
        == 0.5
    )
