"""End-to-end tests for the command-line interface."""

import json
import shlex

import pytest

from annals import OPEN_END
from annals.cli import main
from annals.profiles import FOLDER_PROFILES, TRACKED_17
from annals.queries.expected import expected_sql
from annals.queries.index import all_queries
from annals.sources.files import unique_name
from annals.sources.tables import read_table
from tests.support import (
    FEB,
    FEB_9,
    JAN,
    MAR,
    MAR_9,
    assert_matches_sql,
    bag,
    changes,
    make_df,
    make_history,
)

VERSIONS = [
    ("a", "x", 1, JAN, FEB_9),
    ("a", "x", 2, FEB, MAR_9),
    ("b", "x", 3, MAR, OPEN_END),
]


def test_compare_legacy_uses_15_tracked_columns_for_folder_profiles(
    spark, store, tmp_path
):
    def make_profile(user_id, **overrides):
        defaults = dict.fromkeys(FOLDER_PROFILES.snapshot_schema.names) | dict.fromkeys(
            TRACKED_17, 1
        )
        return (defaults | {"user_id": user_id, "name": "old"} | overrides).values()

    snapshot_rows = [
        make_profile("renamed", name="new"),
        make_profile("untracked", compliment_note=2, compliment_plain=None),
        make_profile("changed", fans=2),
        make_profile("nulled", fans=None),
    ]
    history_rows = [
        (*make_profile(user_id), JAN, OPEN_END) for user_id, *_ in snapshot_rows
    ]
    store.publish(make_df(spark, history_rows, FOLDER_PROFILES.schema), JAN)
    lines = (
        ",".join("" if value is None else str(value) for value in row)
        for row in snapshot_rows
    )
    (tmp_path / "user_20200210_0.csv").write_text("\n".join(["header", *lines]))
    path_args = f"{tmp_path}/differences --store {store.root} --landing {tmp_path}"
    assert (
        main(
            shlex.split(
                f"compare-legacy 20200210 {path_args} --dimension folder-profiles"
            )
        )
        == 1
    )
    diff_df = spark.read.orc(f"{tmp_path}/differences")
    assert bag(diff_df.select("user_id", "fans", "exp_dt", "effect", "copies")) == bag(
        [("nulled", 1, FEB_9, "added", 1), ("nulled", None, OPEN_END, "added", 1)]
    )


def test_adopts_and_migrates_existing_folder(spark, hostile_dir, tmp_path):
    table_name = unique_name("profiles")
    legacy_df = read_table(spark, hostile_dir, "folder_history")
    legacy_df.select(*reversed(FOLDER_PROFILES.schema.names)).write.orc(
        f"{tmp_path}/old"
    )
    assert (
        main(
            shlex.split(f"adopt 20180731 --folder {tmp_path}/old --store {tmp_path}/a")
        )
        == 0
    )
    assert (
        main(
            shlex.split(
                f"migrate {tmp_path}/a --store {tmp_path}/b --table {table_name}"
            )
        )
        == 0
    )
    assert_matches_sql(
        spark.table(table_name), hostile_dir, expected_sql("folder_to_table_migration")
    )


def test_lists_and_runs_queries_by_name(spark, sample_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert (
        main(["query", "coverage_gaps", sample_dir, "--output", f"{tmp_path}/gaps"])
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/gaps")
    assert_matches_sql(output_df, sample_dir, expected_sql("coverage_gaps"))


def test_rejects_invalid_run_date_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["first-run", "20200230", "--store", "unused", "--landing", "unused"])
    assert "yyyyMMdd" in capsys.readouterr().err
