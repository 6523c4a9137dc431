"""A quality classifier using subword embeddings (based on Joulin et al., "Bag of tricks", 2017).

Word n-grams (n = 1 to 3) and character n-grams (n = 3 to 5) are hashed into an embedding table. A
text is represented by the mean of its feature embeddings and classified by a softmax layer. Case
and punctuation are preserved because they are strong quality signals. So is repetition, regardless
of content: all repeat occurrences of multi-word n-grams within a text share one embedding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    iter_chunks,
    get_bytes_and_offsets,
    lengths_to_offsets,
    mix64,
    segment_sums,
    hash_words,
)
from annals.llm.expressions import valid_utf8_text
from annals.llm.frames import stored

_SHORTEST_RUN, _LONGEST_RUN = 3, 5
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        most_examples: Maximum number of labelled rows sampled for training.
        most_bytes: Maximum total size of the sampled texts. Texts are never truncated.
        hash_bits: The embedding table has ``2 ** hash_bits`` vectors of length ``dimensions``.
        steps: Approximate total number of SGD steps, clipped to between 3 and 50 epochs.
    """

    most_examples: int = 4096
    most_bytes: int = 16 << 20
    hash_bits: int = 18
    dimensions: int = 8
    steps: int = 4096
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings (``vectors``), plus ``output`` weights and ``bias`` for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Examples are sampled by hash within the limits of ``config``, so training is deterministic. Null
    ids, other label values and labels without a document are ignored. Duplicate rows count once,
    and a document with both labels counts for both. With no examples, every score is 0.5.
    """
    sample = _sample_examples(docs, labels, config)
    examples = [
        example
        for texts in iter_chunks(sample["text"].combine_chunks(), _CHUNK_BYTES)
        for example in _feature_frequencies(texts, config.hash_bits)
    ]
    return _fit_sgd(examples, sample["label"].to_numpy(), config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, based only on the full ``text``.

    Null text is treated as empty. Rows are scored independently without a shuffle, so ids,
    duplicate rows and empty input need no special handling.
    """
    # Averaging and the output layer are linear, so tasks need only one weight per feature.
    feature_weights = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    intercept = float(model.bias[1] - model.bias[0])
    hash_bits = len(feature_weights).bit_length() - 1

    def compute_logits(texts: pa.Array) -> np.ndarray:
        weight_sums, feature_counts = np.zeros((2, len(texts)))
        for features, offsets in hashed_features(texts, hash_bits):
            weight_sums += segment_sums(feature_weights.take(features), offsets)
            feature_counts += np.diff(offsets)
        return intercept + weight_sums / feature_counts

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [compute_logits(chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES)]
        )
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    return docs.withColumn("score", score(valid_utf8_text()))


def hashed_features(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the embedding table indices and per-text offsets for each feature type."""
    unigrams, offsets = hash_words(texts)
    bigrams = _extend_ngram_hashes(unigrams, unigrams, offsets)
    trigrams = _extend_ngram_hashes(bigrams, unigrams, offsets)
    for ngrams in (
        unigrams,
        _mask_duplicate_hashes(bigrams, offsets),
        _mask_duplicate_hashes(trigrams, offsets),
    ):
        yield (ngrams >> (64 - hash_bits)).astype(np.uint32), offsets

    # Left-pad each text with enough spaces that no character n-gram spans two texts.
    padding = " " * (_LONGEST_RUN - 1)
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), padding)
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = get_bytes_and_offsets(padded)[0].tobytes().decode() + padding
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ngrams = np.ones(offsets[-1], np.uint32)
    for length in range(1, _LONGEST_RUN + 1):
        ngrams = (
            ngrams ^ (ngrams >> 15) ^ code_points[length - 1 :][: len(ngrams)]
        ) * _HASH_MULTIPLIER
        if length >= _SHORTEST_RUN:
            yield ngrams >> (32 - hash_bits), offsets


def _extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each word together with the n-gram immediately preceding it in the same text."""
    prefix_hashes = np.concatenate([np.zeros(1, np.uint64), ngram_hashes])
    prefix_hashes[offsets] = 0
    return mix64(prefix_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes)


def _mask_duplicate_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the high bits of each text's hashes, sorted, with repeat occurrences set to 0."""
    text_bits = len(offsets).bit_length()
    text_prefixes = np.arange(len(offsets) - 1, dtype=np.uint64) << (64 - text_bits)
    keys = np.sort(np.repeat(text_prefixes, np.diff(offsets)) | hashes >> text_bits)
    return (keys << text_bits) * changes(keys)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample ``text`` and ``label`` rows. Ids are sampled first to avoid shuffling other texts."""
    seed = lit(config.seed)
    sampled_labels = stored(
        labels.select("doc_id", "label")
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(xxhash64(seed, "doc_id"), "label")
        .limit(config.most_examples),
        "drawn_labels",
    )
    examples = stored(
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= config.most_bytes)
        .select(
            xxhash64(seed, "doc_id", "label", "text").alias("draw"), "label", "text"
        )
        .distinct(),
        "examples",
    )
    within_budget = (
        examples.select("draw", octet_length("text").alias("bytes"))
        .orderBy("draw")
        .limit(config.most_examples)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes") <= config.most_bytes)
    )
    hash_cutoff = within_budget.agg(F.max("draw")).first()[0]
    sample = examples.filter(col("draw") <= lit(hash_cutoff))
    return (
        sample.withColumn("label", col("label").cast("int")).toArrow().sort_by("draw")
    )


def _feature_frequencies(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct features and their relative frequencies."""
    features_by_type = [
        np.split(values, offsets[1:-1])
        for values, offsets in hashed_features(texts, hash_bits)
    ]
    for text_features in zip(*features_by_type):
        features, counts = np.unique(np.concatenate(text_features), return_counts=True)
        yield features, (counts / counts.sum()).astype(np.float32)


def _fit_sgd(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.hash_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    ).astype("f4")
    bias = np.zeros(2, np.float32)

    epochs = np.clip(config.steps // max(len(examples), 1), 3, 50)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, index in enumerate(example_order):
        features, frequencies = examples[index]
        feature_embeddings = embeddings.take(features, axis=0)
        mean_embedding = frequencies @ feature_embeddings
        logits = mean_embedding @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        error *= config.learning_rate * (1 - step / len(example_order))
        # Scale the update so that the mean embedding moves equally far for long and short texts.
        embeddings[features] = feature_embeddings - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(mean_embedding, error)
        bias -= error
    return QualityModel(embeddings, output_weights, bias)
