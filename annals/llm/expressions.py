"""Column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
)

WHITE_SPACE = r"\x20\x09-\x0D"

_BLOCK_SIZE = 128


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty())


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used to detect duplicates without shuffling content."""
    return unhex(sha2(content, 256))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum an array's elements as ``data_type``."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Return the inclusive cumulative sums of an integer array.

    Each append copies the array, so long arrays are summed in blocks.
    """

    def prefix_sums(initial: Column, block: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_sums = transform(blocks, lambda block: total(block))
        return let(
            prefix_sums(lit(0).cast("bigint"), block_sums),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(
                    prefix_sums(offsets[i], block), 2, _BLOCK_SIZE
                ),
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    return flatten(let(let(values, split_into_blocks), accumulate_blocks))
