"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. A suffix array of the
whole corpus would not fit on one machine, so suffixes are partitioned by content:

1. A window's *anchor* is its minimizer: the minimum hash of its substrings of about half its
   length. Equal windows have equal anchors. Adjacent windows usually do too, and are grouped into
   one *segment*.
2. Anchors are counted across the corpus. A segment whose anchor occurs only once cannot have a
   duplicate and is filtered out.
3. The remaining segments are shuffled by anchor. Each task runs a blockwise suffix sort, one batch
   at a time. Equal windows end up adjacent, and only those in the earliest document are kept.

Hot (*crowded*) anchors, typical of boilerplate, would skew the shuffle. Their segments are first
suffix-sorted and deduplicated within each block of the corpus. Only windows from the earliest
document containing them are shuffled, keyed by a hash of the full window, which spreads a hot
anchor's windows across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    changes,
    iter_chunks,
    sliding_uint64_view,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    find_true_runs,
)
from annals.llm.expressions import text_or_empty
from annals.llm.frames import enrich_from_lookup, stored
from annals.llm.suffix_sort import iter_sorted_buckets

# Texts are split into overlapping pieces, which are hashed into blocks for anchor counting.
_PIECE_BYTES = 128 << 10
_BLOCK_BYTES = 4 << 20
_MAX_SEGMENT_WINDOWS = 256

# A passage is a byte range of a document: either a segment with a route (its shuffle key) and
# content, or a duplicate run with both null. The variant distinguishes texts that share an id.
_PASSAGES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "length": pa.int32(),
        "route": pa.int64(),
        "content": pa.binary(),
    }
)
_RUNS_SCHEMA = pa.schema(list(_PASSAGES_SCHEMA)[:4])
_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    sort_bytes: int = 512 << 10,
    crowded_from: int | None = None,
    waves: int = 2,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal ranges (``start``, ``end``) of removed UTF-8 bytes, and
    ``kept``, the remaining bytes. ``kept`` is binary because a removal may split a character.
    Matches are found in the original input and never cross document boundaries. Repeats within a
    document are ignored. The result is exact: hashes only determine where bytes are compared.

    Each task sorts about ``sort_bytes`` at a time. An anchor is hot if it has at least
    ``crowded_from`` segments. The default threshold is between 4,096 and 65,536, where block-local
    deduplication starts to pay off. Segments are shuffled in ``waves`` sequential passes, each
    freeing its disk space before the next. None of these settings affects the result.

    Null text is treated as empty, and long texts are split across tasks. Rows with the same id are
    not deduplicated against each other, so duplicate rows get the same result. Rows with a null id
    are left intact and do not affect other rows. Empty input produces empty output.
    """
    if window < 8 or waves < 1:
        raise ValueError("a window needs 8 bytes at least, and there must be a wave")
    content = text_or_empty().cast("binary")
    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), F.hash(content).alias("variant")
    )
    texts = (
        docs.select(key.alias("key"), content.alias("content"))
        .select("key.*", "content")
        .where(col("doc_id").isNotNull() & (length("content") >= window))
    )
    # Duplicate rows would all hash to the same block. Check the ids first to avoid shuffling the
    # texts unnecessarily.
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        texts = texts.distinct()
    candidates = stored(
        _find_candidate_passages(texts, window, crowded_from), "segments"
    )
    run_dfs = [_runs_by_text(candidates.where("route IS NULL"))]
    for wave in range(waves):
        runs = (
            candidates.where(pmod("route", lit(waves)) == wave)
            .drop("length")
            .repartition("route")
            .sortWithinPartitions("route", "doc_id")
            .mapInArrow(
                partial(_sort_segments, window, sort_bytes),
                from_arrow_schema(_RUNS_SCHEMA),
            )
        )
        run_dfs.append(stored(_runs_by_text(runs), "repeated_runs"))
    duplicate_runs = (
        reduce(DataFrame.unionByName, run_dfs)
        .groupBy(struct("doc_id", "variant").alias("key"))
        .agg(flatten(collect_list("runs")).alias("runs"))
    )
    remove_runs_udf = arrow_udf(_remove_runs, f"kept BINARY, spans {_SPANS_SCHEMA}")

    def build_output_columns(match: Column) -> dict[str, Column]:
        # Avoid sending texts without duplicates to the Python worker.
        result = remove_runs_udf(when(match.isNotNull(), content), match["runs"])
        return {
            "removed_spans": result["spans"],
            "kept": coalesce(result["kept"], content),
        }

    return enrich_from_lookup(docs, key, duplicate_runs, build_output_columns)


def _runs_by_text(runs: DataFrame) -> DataFrame:
    """Collect each text's runs, packing start and length into one integer.

    The list size is bounded because a text has fewer runs than bytes.
    """
    packed = expr("shiftleft(bigint(start), 32) + length")
    return runs.groupBy("doc_id", "variant").agg(collect_list(packed).alias("runs"))


def _find_candidate_passages(
    texts: DataFrame, window: int, crowded_from: int | None
) -> DataFrame:
    """Return segments with a shared anchor, plus block-local duplicate runs for hot anchors."""
    total_bytes = texts.agg(F.sum(length("content"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / _BLOCK_BYTES), parallelism)
    crowded_from = crowded_from or min(max(16 * num_blocks, 1 << 12), 1 << 16)
    starts = sequence(lit(0), length("content") - window, lit(_PIECE_BYTES))
    pieces = (
        texts.withColumn("start", explode(starts))
        .withColumn(
            "content", expr(f"substr(content, start + 1, {_PIECE_BYTES + window - 1})")
        )
        .withColumn(
            "block", pmod(xxhash64("doc_id", "variant", "start"), lit(num_blocks))
        )
    )
    by_block = pieces.groupBy("block")
    shared_anchors = (
        by_block.applyInArrow(
            lambda block: _count_anchors(block, window, num_blocks),
            "shard BIGINT, asker BIGINT, tags ARRAY<INT>, counts ARRAY<INT>",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shared_anchors(shard, crowded_from),
            "asker BIGINT, tags ARRAY<BIGINT>, crowded ARRAY<BOOLEAN>",
        )
    )
    return by_block.cogroup(shared_anchors.groupBy("asker")).applyInArrow(
        lambda block, anchors: _select_segments(block, anchors, window, num_blocks),
        from_arrow_schema(_PASSAGES_SCHEMA),
    )


def _split_segments(
    pieces: pa.Array, window: int, num_shards: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's offset in the concatenated pieces, window count and anchor tag.

    A tag's high 32 bits identify the shard that counts the anchor. Its low 32 bits come from the
    anchor hash.
    """
    anchor_words = max(window // 16, 1)
    hashes_per_window = window - 8 * anchor_words + 1
    results, chunk_offset = [], 0
    for chunk in iter_chunks(pieces, _PIECE_BYTES // 2):
        content, offsets = get_bytes_and_offsets(chunk)
        words = sliding_uint64_view(content, beyond=window).copy()
        min_hashes = np.zeros(len(content) + hashes_per_window - 1, np.uint64)
        for i in range(anchor_words):
            min_hashes = (
                min_hashes + words[8 * i :][: len(min_hashes)]
            ) * GOLDEN_RATIO_64
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step

        window_ends = offsets[1:] - window + 1
        is_split = changes(min_hashes)
        is_split[::_MAX_SEGMENT_WINDOWS] = is_split[offsets[:-1]] = is_split[
            window_ends
        ] = True
        splits = np.flatnonzero(is_split)
        in_bounds = splits < window_ends[np.searchsorted(offsets, splits, "right") - 1]
        counts = np.diff(splits, append=len(content))
        results.append(
            (
                splits[in_bounds] + chunk_offset,
                counts[in_bounds],
                min_hashes[splits[in_bounds]],
            )
        )
        chunk_offset += len(content)
    starts, counts, anchors = map(np.concatenate, zip(*results))
    anchors = mix64(anchors)
    return (
        starts,
        counts,
        ((anchors >> 32) % num_shards << 32 | anchors & 0xFFFFFFFF).view(np.int64),
    )


def _count_anchors(block: pa.Table, window: int, num_shards: int) -> pa.Table:
    """Count the anchor tags in a block, returning one row per shard."""
    starts, counts, tags = _split_segments(
        block["content"].combine_chunks(), window, num_shards
    )
    # The remainder of a segment split at the length limit is not a new occurrence. Full-length
    # segments do count, so that long periodic text makes its anchor hot.
    is_new = changes(tags) | (counts == _MAX_SEGMENT_WINDOWS)
    is_new[1:] |= starts[1:] != (starts + counts)[:-1]
    tags, counts = np.unique(tags[is_new], return_counts=True)
    shard_starts = np.flatnonzero(changes(tags >> 32))
    offsets = np.append(shard_starts, len(tags))
    return pa.table(
        {
            "shard": tags[shard_starts] >> 32,
            "asker": pa.repeat(block["block"][0], len(shard_starts)),
            "tags": to_list_array(tags.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _find_shared_anchors(shard: pa.Table, crowded_from: int) -> pa.Table:
    """Return each source block's tags that occur more than once globally, flagging hot ones."""
    tag_lists = shard["tags"].combine_chunks()
    tags = tag_lists.flatten().to_numpy().view(np.uint32)
    _, inverse = np.unique(tags, return_inverse=True)
    totals = np.bincount(
        inverse, shard["counts"].combine_chunks().flatten().to_numpy()
    )[inverse]
    shared = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(
        shared, lengths_to_offsets(tag_lists.value_lengths().to_numpy())
    )
    return pa.table(
        {
            "asker": shard["asker"],
            "tags": to_list_array(
                tags[shared] | np.int64(shard["shard"][0].as_py() << 32), offsets
            ),
            "crowded": to_list_array(totals[shared] >= crowded_from, offsets),
        }
    ).filter(np.diff(offsets) > 0)


def _select_segments(
    block: pa.Table, anchors: pa.Table, window: int, num_shards: int
) -> pa.Table:
    """Select a block's segments with shared anchors, deduplicating hot ones locally first."""
    if not len(anchors):
        return _PASSAGES_SCHEMA.empty_table()
    pieces = _Passages(block.sort_by("doc_id"))
    starts, counts, tags = _split_segments(
        pieces.rows["content"].combine_chunks(), window, num_shards
    )
    shared_tags = anchors["tags"].combine_chunks().flatten()
    is_hot = np.isin(
        tags, shared_tags.filter(anchors["crowded"].combine_chunks().flatten())
    )
    is_cold = np.isin(tags, shared_tags) & ~is_hot
    selected = [
        pieces.segments(starts[is_cold], counts[is_cold] + window - 1, tags[is_cold])
    ]

    hot_indices = np.flatnonzero(is_hot)
    hot_indices = hot_indices[np.argsort(tags[hot_indices], stable=True)]
    for batch_start in range(0, len(hot_indices), 1 << 14):
        batch = hot_indices[batch_start : batch_start + (1 << 14)]
        segments = pieces.segments(
            starts[batch], counts[batch] + window - 1, tags[batch]
        )
        selected += _reduce_hot_segments(_Passages(segments), window)
    return pa.concat_tables(selected, promote_options="default")


def _reduce_hot_segments(segments: _Passages, window: int) -> list[pa.Table]:
    """Return the duplicate runs within these segments, and the rest keyed by full-window hash."""
    is_duplicate, _ = segments.compare_windows(window)
    pending = _window_starts(segments.offsets, window)
    pending = pending[~is_duplicate[pending]]
    routes = np.zeros(len(pending), np.uint64)
    for word in _window_words(sliding_uint64_view(segments.text), pending, window):
        routes = mix64(routes + word)
    # Keep adjacent identical windows, such as a line of dashes, in one segment.
    group_starts = np.flatnonzero(
        changes(routes) | changes(pending - np.arange(len(pending)))
    )
    lengths = np.diff(group_starts, append=len(pending)) + window - 1
    rekeyed = segments.segments(
        pending[group_starts], lengths, routes[group_starts].view(np.int64)
    )
    return [segments.covered_runs(is_duplicate, window), rekeyed]


def _sort_segments(
    window: int, sort_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate runs in segments that are ordered by route, then document id.

    When a route spans several batches, segments holding the first occurrence of a window are
    carried over and sorted again with the next batch. This avoids loading a whole route into memory.
    """
    carryover = []
    for batch in _rebatch_by_size(batches, sort_bytes):
        segments = _Passages(pa.concat_tables([*carryover, batch]))
        is_duplicate, is_first = segments.compare_windows(window)
        yield from segments.covered_runs(is_duplicate, window).to_batches()
        routes = segments.rows["route"].to_numpy()
        carryover = [segments.rows.filter(is_first & (routes == routes[-1]))]


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered["content"].nbytes for buffered in buffer) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class _Passages:
    """Document passages whose contents are concatenated into a single ``text`` buffer."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.combine_chunks()
        self.text, self.offsets = get_bytes_and_offsets(
            self.rows["content"].combine_chunks()
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the passage containing each position in ``text``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Table:
        """Map ranges of ``text`` to byte ranges in their source documents."""
        row_indices = self.row_at(starts)
        doc_offsets = (
            self.rows["start"].to_numpy()[row_indices]
            + starts
            - self.offsets[row_indices]
        )
        doc_keys = self.rows.select(["doc_id", "variant"]).take(row_indices)
        return pa.table(
            [*doc_keys.columns, doc_offsets, lengths], _RUNS_SCHEMA.names
        ).cast(_RUNS_SCHEMA)

    def segments(
        self, starts: np.ndarray, lengths: np.ndarray, routes: np.ndarray
    ) -> pa.Table:
        """Return the same ranges as ``runs``, with ``route`` and ``content`` columns added."""
        text = self.text.tobytes()
        bounds = zip(starts.tolist(), (starts + lengths).tolist())
        contents = pa.array([text[start:end] for start, end in bounds], pa.binary())
        return pa.table(
            [*self.runs(starts, lengths).columns, routes, contents],
            schema=_PASSAGES_SCHEMA,
        )

    def covered_runs(self, is_start: np.ndarray, window: int) -> pa.Table:
        """Return the ``runs`` covered by the windows starting at the flagged positions."""
        starts, ends = find_true_runs(is_start)
        return self.runs(starts, ends - starts + window - 1)

    def compare_windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for duplicate windows (per position) and first occurrences (per passage).

        A position is flagged if its window also occurs under a smaller document id. A passage is
        flagged if it holds the first occurrence of any window. Passages that share a window must be
        ordered by id. Identical passages are sorted only once.
        """
        encoded = self.rows["content"].combine_chunks().dictionary_encode()
        text, offsets = get_bytes_and_offsets(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        position_to_row = np.repeat(
            np.unique(codes, return_index=True)[1], np.diff(offsets)
        )
        first_positions = _find_first_occurrences(
            text, _window_starts(offsets, window), window
        )

        ids = self.rows["doc_id"].to_numpy()
        counts = np.diff(self.offsets) - window + 1
        first_row = position_to_row[
            first_positions[concat_ranges(offsets[codes], counts)]
        ]
        is_duplicate = np.zeros(len(self.text), bool)
        is_first = np.zeros(len(ids), bool)
        is_duplicate[_window_starts(self.offsets, window)] = ids[first_row] < np.repeat(
            ids, counts
        )
        is_first[first_row] = True
        return is_duplicate, is_first


def _find_first_occurrences(
    text: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Map each position in ``starts`` to the smallest one with the same window.

    Relies on equal windows being adjacent in suffix order.
    """
    words = sliding_uint64_view(text).copy()
    first_positions = np.zeros(len(text), np.int64)
    for suffixes in iter_sorted_buckets(text, starts, depth=window):
        change_masks = [
            changes(word) for word in _window_words(words, suffixes, window)
        ]
        group_starts = np.flatnonzero(np.logical_or.reduce(change_masks))
        sizes = np.diff(group_starts, append=len(suffixes))
        first_positions[suffixes] = np.repeat(
            np.minimum.reduceat(suffixes, group_starts), sizes
        )
    return first_positions


def _window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return every start position where a full window fits within its passage."""
    return concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)


def _window_words(
    words: np.ndarray, starts: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the contents of the windows as 8-byte words."""
    for offset in range(0, window, 8):
        yield words[min(offset, window - 8) :][starts]


def _remove_runs(contents: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove each text's runs, returning the remaining bytes and the merged removed spans."""
    cleaned, spans = [], []
    for content, doc_runs in zip(contents, runs):
        if not doc_runs.is_valid:
            cleaned.append(None)
            spans.append([])
            continue
        starts, lengths = np.divmod(np.sort(doc_runs.values.to_numpy()), 1 << 32)
        max_ends = np.maximum.accumulate(starts + lengths)
        is_gap = starts[1:] > max_ends[:-1]
        starts = starts[np.append(True, is_gap)].tolist()
        ends = max_ends[np.append(is_gap, True)].tolist()
        text = content.as_py()
        cleaned.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
        spans.append(list(zip(starts, ends)))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.binary()), pa.array(spans, pa.list_(span_type))],
        ["kept", "spans"],
    )
