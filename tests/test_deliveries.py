"""Tests for reading and writing CSV. All malformed lines are synthetic test data."""

import random
from datetime import date

import pytest
from pyspark.sql.types import StructType
from annals.sources.extracts import read_extract, write_extract
from tests.support import JAN, bag, make_df

TYPED_SCHEMA = (
    StructType()
    .add("id", "string")
    .add("n", "integer")
    .add("x", "double")
    .add("day", "date")
)
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def reference_parse_fields(line, trim):
    """Parse a CSV line one character at a time, as a reference implementation of the format."""
    fields, text, state = [], "", "start"
    for character in line.removesuffix("\r"):
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields, text, state = [*fields, text], "", "start"
        elif character == '"' and state in ("start", "closed"):
            state, text = "quoted", text + ('"' if state == "closed" else "")
        elif character == " " and trim and state in ("start", "indented"):
            state = "indented"
        else:
            state, text = "bare", text + character
    return [field or None for field in (*fields, text)]


def test_extract_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(0)
    alphabet = 'a,"\\ #\t\r\n\ufeff\U0001f600'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(5000)]
    rows = [(text, 1, 0.1, JAN) for text in (*texts, "None")] + [
        (None, None, None, None)
    ]
    write_extract(
        make_df(spark, rows, TYPED_SCHEMA), str(tmp_path / "out"), rows_per_file=500
    )
    assert bag(read_extract(spark, str(tmp_path / "out"), TYPED_SCHEMA)) == bag(rows)
