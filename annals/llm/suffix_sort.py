"""Blockwise suffix sorting with a difference cover (Karkkainen, "Fast BWT in small space", 2007).

Suffixes starting at the cover's residues form a sample of about one fifth, which is ranked first.
For any two suffixes, some shift smaller than the period moves both into the sample. Byte comparison
is therefore limited to one period, and remaining ties are broken by comparing two sample ranks. The
suffix array is built one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from annals.llm.arrays import changes, sliding_uint64_view

# Difference cover: every residue modulo the period is the difference of two of these values.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# A sort key holds a tie group id in its high bits, followed by this many bytes of text or a rank.
_KEY_BYTES = 5
_MAX_TIES = 2 ** (64 - 8 * _KEY_BYTES)

_REACHES_COVER = np.isin(
    (np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_COVER_INDEX = np.searchsorted(
    np.add.outer([0, COVER_PERIOD], DIFFERENCE_COVER).ravel(),
    np.arange(2 * COVER_PERIOD),
)
# For each pair of residues: the smallest shift that moves both into the cover, and the cover index
# of the first after that shift.
_COVER_SHIFT = (_REACHES_COVER[:, None] & _REACHES_COVER).argmax(axis=2)
_SHIFTED_COVER_INDEX = _COVER_INDEX[np.arange(COVER_PERIOD)[:, None] + _COVER_SHIFT]


def iter_sorted_buckets(
    text: np.ndarray, starts: np.ndarray, depth: int, bucket_size: int = 1 << 15
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the positions in ``starts`` as consecutive buckets.

    Suffixes are sorted by at least their first ``depth`` bytes, treating the text as zero-padded.
    Buckets hold about ``bucket_size`` suffixes, but suffixes with the same two-byte prefix always
    share a bucket.
    """
    # Encode the bytes at each position as a big-endian integer to preserve lexicographic order.
    words = sliding_uint64_view(text, beyond=4 * COVER_PERIOD).view(">u8") >> (
        64 - 8 * _KEY_BYTES
    )
    ranks = _rank_sample(words, len(text), depth)
    prefixes = (words[starts] >> 8 * (_KEY_BYTES - 2)).view(np.int64)
    prefix_to_bucket = np.cumsum(np.bincount(prefixes)) // bucket_size
    buckets = prefix_to_bucket.astype(np.int32)[prefixes]
    for bucket in np.flatnonzero(np.bincount(buckets)):
        suffixes = _SuffixSortState(starts[buckets == bucket])
        suffixes.sort_by_bytes(words, COVER_PERIOD - 1)
        _break_ties_by_sample_rank(suffixes, ranks)
        yield suffixes.starts


class _SuffixSortState:
    """State of an in-progress suffix sort.

    Attributes:
        starts: Suffix start positions, sorted by the prefix compared so far.
        is_first: Whether each suffix differs from its predecessor within that prefix.
        tied: Indices into ``starts`` of the suffixes still tied with an adjacent one.
        members: Start positions of the tied suffixes.
    """

    def __init__(self, starts: np.ndarray):
        if len(starts) >= 2 * _MAX_TIES:
            raise ValueError("too many suffixes to sort at once")
        self.starts = self.members = starts
        self.is_first = np.arange(len(starts)) == 0
        self.tied = np.arange(len(starts))

    def sort_ties(self, keys: np.ndarray, is_final: np.ndarray | None = None) -> None:
        """Sort each tie group by ``keys``. Members flagged in ``is_final`` skip later rounds."""
        group_ids = self.is_first.take(self.tied).astype(np.uint64).cumsum()
        keys = group_ids << (8 * _KEY_BYTES) | keys
        # With small tie groups the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=len(keys) < 32 * int(group_ids[-1]))
        self.starts[self.tied] = members = self.members.take(order)
        self.is_first[self.tied] = is_first = changes(keys.take(order))
        is_unique = is_first & np.append(is_first[1:], True)
        unresolved = np.flatnonzero(
            ~(is_unique if is_final is None else is_unique | is_final.take(order))
        )
        self.tied, self.members = self.tied.take(unresolved), members.take(unresolved)

    def sort_by_bytes(self, words: np.ndarray, num_bytes: int) -> None:
        """Sort the suffixes by at least their first ``num_bytes`` bytes."""
        for offset in range(0, num_bytes, _KEY_BYTES):
            if len(self.tied):
                self.sort_ties(words[offset:].take(self.members))


def _rank_sample(words: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling and return the ranks in position order.

    The sample extends one period past the text, so later positions are clipped to its last suffix.
    """
    sample = _SuffixSortState(
        (
            np.arange(0, length + COVER_PERIOD + 1, COVER_PERIOD)[:, None]
            + DIFFERENCE_COVER
        ).ravel()
    )
    sample.sort_by_bytes(words, COVER_PERIOD)
    ranks = np.empty(len(sample.starts), np.int32)
    periods = 1
    while True:
        indices = _sample_index(sample.starts)
        ranks[indices] = np.cumsum(sample.is_first, dtype=np.int32)
        if periods * COVER_PERIOD >= depth or not len(sample.tied):
            return ranks
        next_ranks = ranks.take(
            indices[sample.tied] + periods * len(DIFFERENCE_COVER), mode="clip"
        )
        sample.sort_ties(next_ranks.astype(np.uint64))
        periods *= 2


def _break_ties_by_sample_rank(suffixes: _SuffixSortState, ranks: np.ndarray) -> None:
    """Quicksort all tie groups at once. Tied suffixes share a prefix, so sample ranks suffice."""
    while len(suffixes.tied):
        members = suffixes.members
        group_starts = np.flatnonzero(suffixes.is_first[suffixes.tied])
        sizes = np.diff(group_starts, append=len(members))
        pivots = np.repeat(group_starts + sizes // 2, sizes)
        periods = members // COVER_PERIOD
        residues = members - periods * COVER_PERIOD
        base = periods * len(DIFFERENCE_COVER)
        pair_index = residues * COVER_PERIOD + residues.take(pivots)
        member_ranks = ranks.take(base + _SHIFTED_COVER_INDEX.take(pair_index))
        signs = np.sign(
            member_ranks
            - ranks.take(base.take(pivots) + _SHIFTED_COVER_INDEX.T.take(pair_index))
        )
        suffixes.sort_ties((signs + 1).astype(np.uint64), is_final=signs == 0)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // COVER_PERIOD
    return (
        periods * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions - periods * COVER_PERIOD]
    )
