"""NumPy helpers for processing batches of texts inside Spark tasks.

The values for a batch are stored in one flat array. The values for text ``i`` are
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def iter_chunks(
    texts: pa.Array, chunk_bytes: int, row_bytes: int = 64
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``, counting at least ``row_bytes`` per text.

    Texts are never split, so working memory scales with the longest text, not the batch size.
    """
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), row_bytes)
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // chunk_bytes))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``beyond`` past the end.

    The data is zero-padded. The result is a strided view that uses one byte per offset.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    result = np.zeros(len(offsets) - 1)
    non_empty = offsets[:-1] < offsets[1:]
    result[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return result


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word, plus per-text offsets."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    starts, ends = find_true_runs((data != 32) & ((data < 9) | (data > 13)))
    block_counts = (ends - starts + 7) >> 3
    block_index = concat_ranges(np.zeros_like(starts), block_counts)
    position = np.repeat(starts, block_counts) + 8 * block_index
    excess_bits = 8 * np.maximum(position + 8 - np.repeat(ends, block_counts), 0)
    word_bytes = sliding_uint64_view(data)[position] << excess_bits.astype(np.uint64)
    hashed = mix64(
        word_bytes
        + (64 * block_index + excess_bits + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(
        hashed, lengths_to_offsets(block_counts)[:-1]
    ), np.searchsorted(starts, offsets)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
