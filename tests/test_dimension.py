"""Tests for dimension definitions and run date helpers."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from annals import Dimension
from annals.functions.dates import day_before, parse_run_date, quarter_ends, to_run_date
from annals.profiles import FOLDER_PROFILES, PROFILES
from tests.support import bag, make_df

ACCOUNT_SCHEMA = (
    StructType().add("id", "string").add("label", "string").add("balance", "integer")
)

RUN_DATES = {
    "19000101": date(1900, 1, 1),
    "20200229": date(2020, 2, 29),
    "20991230": date(2099, 12, 30),
}
INVALID_RUN_DATES = [
    "",
    " 20180831",
    "20180831\n",
    "2018-08-31",
    "2018831",
    "20180231",
    "20181301",
]
INVALID_RUN_DATES += ["18991231", "20991231", "2018083\u0661"]


def test_all_attributes_are_tracked_by_default():
    dimension = Dimension.of(ACCOUNT_SCHEMA, ["id"], stamp="loaded_on")
    assert dimension.tracked == ("label", "balance")
    assert dimension.schema.names == [
        *ACCOUNT_SCHEMA.names,
        "eff_dt",
        "exp_dt",
        "loaded_on",
    ]
    assert dimension.snapshot_schema.names == [*ACCOUNT_SCHEMA.names, "date"]


@pytest.mark.parametrize(
    ("keys", "tracked"),
    [
        ([], None),
        (["nobody"], None),
        (["id"], []),
        (["id"], ["id"]),
        (["id"], ["exp_dt"]),
    ],
)
def test_rejects_invalid_key_or_tracked_columns(keys, tracked):
    with pytest.raises(ValueError):
        Dimension.of(ACCOUNT_SCHEMA, keys, tracked)


@pytest.mark.parametrize(
    "name", ["eff_dt", "run_date", "outcome", "Before", "_salt", "a.b"]
)
def test_rejects_reserved_column_names(name):
    with pytest.raises(ValueError, match="rename"):
        Dimension.of(
            StructType(list(ACCOUNT_SCHEMA)).add(name, "string"), ["id"], ["balance"]
        )


def test_profile_schemas_differ_in_column_order_and_tracked_columns():
    assert PROFILES.schema.names[-3:] == ["eff_dt", "exp_dt", "proc_dt"]
    assert FOLDER_PROFILES.schema.names[-3:] == ["date", "eff_dt", "exp_dt"]
    assert PROFILES.untracked == ("name", "member_since", "elite")
    assert (len(PROFILES.tracked), len(FOLDER_PROFILES.tracked)) == (17, 15)


@pytest.mark.parametrize("text", RUN_DATES)
def test_parses_valid_run_date(text):
    assert parse_run_date(text) == RUN_DATES[text]


@pytest.mark.parametrize("text", INVALID_RUN_DATES)
def test_rejects_invalid_run_date(text):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        parse_run_date(text)


def test_to_run_date_accepts_same_dates_as_python_parser(spark):
    texts = [*RUN_DATES, *INVALID_RUN_DATES, None]
    parsed_df = make_df(spark, zip(texts), "text STRING").withColumn(
        "day", to_run_date(col("text"))
    )
    assert bag(parsed_df) == bag((text, RUN_DATES.get(text)) for text in texts)


def test_day_before_and_quarter_ends():
    assert day_before(date(2020, 3, 1)) == date(2020, 2, 29)
    assert quarter_ends(date(2019, 9, 30), date(2020, 3, 30)) == [
        date(2019, 9, 30),
        date(2019, 12, 31),
    ]
