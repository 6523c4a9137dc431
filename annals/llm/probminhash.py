"""ProbMinHash signatures (Ertl, 2020) and the probability Jaccard similarity that they estimate.

Probability Jaccard similarity (Moulton and Jiang, 2018) compares weighted sets as distributions.
With equal weights it reduces to the standard Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    hash_words,
)

_SHINGLE_BITS = 52
MAX_TEXTS = 2 ** (64 - _SHINGLE_BITS)


class ShingleBag(NamedTuple):
    """The distinct ``shingles`` of a text as ascending hashes, and their ``weights``."""

    shingles: np.ndarray
    weights: np.ndarray


class ShingleBagBatch(NamedTuple):
    """The concatenated shingle bags of several texts, delimited by ``offsets``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBagBatch:
        """Shingle up to ``MAX_TEXTS`` texts, weighting each shingle by its relative frequency.

        A shingle is ``shingle_size`` consecutive lowercased words. A shorter or empty text
        produces a single shingle containing all its words.
        """
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"no more than {MAX_TEXTS} texts can be shingled at once")
        word_hashes, offsets = hash_words(pc.utf8_lower(texts))
        shingle_counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
        padded_offsets = lengths_to_offsets(shingle_counts + shingle_size - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = word_hashes
        ngram_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            ngram_hashes = (
                ngram_hashes * GOLDEN_RATIO_64 + padded[i:][: len(ngram_hashes)]
            )
        hashes = mix64(
            ngram_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        ) >> (64 - _SHINGLE_BITS)

        text_prefixes = np.arange(len(texts), dtype=np.uint64) << _SHINGLE_BITS
        keys, occurrences = np.unique(
            np.repeat(text_prefixes, shingle_counts) | hashes, return_counts=True
        )
        offsets = np.append(np.searchsorted(keys, text_prefixes), len(keys))
        weights = occurrences / np.repeat(shingle_counts, np.diff(offsets))
        return cls(keys & (2**_SHINGLE_BITS - 1), weights, offsets)

    def split(self) -> list[ShingleBag]:
        """Return one bag per text, copied so that it doesn't keep the whole batch in memory."""
        bounds = zip(self.offsets, self.offsets[1:])
        return [
            ShingleBag(self.shingles[a:b].copy(), self.weights[a:b].copy())
            for a, b in bounds
        ]


def compute_signatures(bags: ShingleBagBatch, num_hashes: int) -> np.ndarray:
    """Compute a signature of ``num_hashes`` sampled shingles for each text.

    Two signatures match at each position with probability equal to the texts' similarity.

    Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate. Each
    arrival is assigned to a random register, which keeps the earliest one. A shingle stops once its
    arrival time passes those of all its text's registers, so most need only one or two arrivals,
    regardless of signature length. The remaining shingles double their draws each iteration.
    """
    shingles, weights, offsets = bags
    num_texts = len(offsets) - 1
    text_ids = np.repeat(np.arange(num_texts), np.diff(offsets))
    min_times = np.full(num_texts * num_hashes, np.inf)
    signatures = np.zeros(num_texts * num_hashes, np.uint64)
    last_times, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draw_ids = np.arange(num_draws + 1, max(2 * num_draws, 1) + 1, dtype=np.uint64)
        random_bits = mix64(draw_ids[:, None] * GOLDEN_RATIO_64 + shingles).view(
            np.int64
        )
        interarrival_times = (
            -np.log(((random_bits & 0xFFFFFFFF) + 0.5) / 2**32) / weights
        )
        times = last_times + np.cumsum(interarrival_times, axis=0)
        registers = text_ids * num_hashes + (
            ((random_bits >> 32) + 2**31) * num_hashes >> 32
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(num_texts, num_hashes).max(axis=1)[text_ids]
        )
        shingles, weights, text_ids, last_times = (
            a[active] for a in (shingles, weights, text_ids, times[-1])
        )
        num_draws += len(draw_ids)
    return signatures.reshape(num_texts, num_hashes)


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit hash per signature band, salted so that different bands hash differently."""
    salts = mix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    return (
        mix64(signatures + salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def similarity(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    This is the sum over shared shingles ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]))``. When
    sorted by ``x / y``, the maximum is the ``y`` term for ``j < i`` and the ``x`` term otherwise.
    """
    indices, is_shared = _search_shingles(right.shingles, left)
    x = left.weights[indices[is_shared]]
    y = right.weights[is_shared]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(
    query: ShingleBag, candidates: Sequence[ShingleBag]
) -> np.ndarray:
    """Return an upper bound on the similarity of ``query`` to each of ``candidates``.

    The bound is the similarity with all shared shingles merged into one. It is exact for equal
    weights.
    """
    shingles, weights = map(np.concatenate, zip(*candidates))
    offsets = lengths_to_offsets([len(candidate.shingles) for candidate in candidates])
    indices, is_shared = _search_shingles(shingles, query)
    x = segment_sums(query.weights[indices] * is_shared, offsets)
    y = segment_sums(weights * is_shared, offsets)
    return x * y / np.maximum(x + y - x * y, 1e-300)


def _search_shingles(
    shingles: np.ndarray, bag: ShingleBag
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(bag.shingles[:-1], shingles)
    return indices, bag.shingles[indices] == shingles
