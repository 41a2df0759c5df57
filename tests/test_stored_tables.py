"""Tests for date-partitioned tables, versioned tables, TSV files and serving folders."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    day,
    create_df,
    add_row_ids,
    collect_sorted_rows,
)
from tillhouse.days import ALL_DAYS, DayRange
from tillhouse.sources import folders
from tillhouse.sources.day_table import DatePartitionedTable
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.targets import FolderTarget
from tillhouse.sources.tsv import TsvFiles, TsvTable
from tillhouse.sources.versioned_table import ReportHistory, VersionedTable

SCHEMA = "dt date, n bigint"
EXISTING_ROWS = [(day(0), 1), (day(1), 1), (day(2), 1)]
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def inject_task_failure(df):
    return df.repartition(2).withColumn(
        "n", F.raise_error(F.lit("lost task")).cast("bigint")
    )


@pytest.mark.parametrize("kind", [DatePartitionedTable, TsvTable, ReportHistory])
class TestReplacingNamedDays:
    def test_clears_days_without_rows_and_preserves_days_outside_range(
        self, folder, rows, kind
    ):
        table = kind(folder, SCHEMA)
        assert collect_sorted_rows(table.read()) == []
        table.replace_days(rows(*EXISTING_ROWS), ALL_DAYS)
        table.replace_days(rows((day(0), 9), (day(1), 2)), DayRange(day(1), day(3)))
        assert collect_sorted_rows(table.read()) == [(day(0), 1), (day(1), 2)]
        assert collect_sorted_rows(table.read([day(1), day(2)])) == [(day(1), 2)]

    def test_failed_write_leaves_table_unchanged(self, folder, rows, kind):
        table = kind(folder, SCHEMA)
        table.replace_days(rows(*EXISTING_ROWS), ALL_DAYS)
        with pytest.raises(SPARK_EXCEPTIONS, match="lost task"):
            table.replace_days(inject_task_failure(rows(*EXISTING_ROWS)), ALL_DAYS)
        assert collect_sorted_rows(table.read()) == EXISTING_ROWS
        table.replace_days(rows((day(5), 5)), ALL_DAYS)
        assert collect_sorted_rows(table.read()) == [(day(5), 5)]


def test_replace_present_overwrites_only_input_partitions(folder, rows):
    table = DatePartitionedTable(folder, SCHEMA)
    table.replace_present(rows(*EXISTING_ROWS))
    table.replace_present(rows((day(1), 2)))
    table.replace_present(rows())
    assert collect_sorted_rows(table.read()) == [(day(0), 1), (day(1), 2), (day(2), 1)]
    assert len(table.read([day(1)]).inputFiles()) == 1


def test_write_resolves_columns_by_name_and_rejects_missing_columns(folder, rows):
    table = DatePartitionedTable(folder, SCHEMA)
    table.replace_present(rows((day(0), 1)).selectExpr("'x' AS extra", "n", "dt"))
    assert collect_sorted_rows(table.read()) == [(day(0), 1)]
    with pytest.raises(AnalysisException):
        table.replace_present(rows((day(0), 1)).drop("n"))


def test_version_stores_only_changed_partitions(folder, rows):
    table = VersionedTable(folder, SCHEMA, "dt")
    table.write(rows(*EXISTING_ROWS), 0)
    table.write(rows((day(1), 11), (day(3), 7)), 1)

    assert collect_sorted_rows(table.read()) == [
        (day(0), 1),
        (day(1), 11),
        (day(2), 1),
        (day(3), 7),
    ]
    assert collect_sorted_rows(table.read(before=1)) == EXISTING_ROWS
    assert len(list_data_files(folder)) == len(EXISTING_ROWS) + 2


def test_version_replay_is_idempotent_and_stale_version_is_rejected(folder, rows):
    for version in (0, 1, 1):
        KeyedTable(folder, SCHEMA, ["dt"]).add(rows((day(0), 1)), version)
    table = KeyedTable(folder, SCHEMA, ["dt"])
    assert collect_sorted_rows(table.read()) == [(day(0), 2)]
    with pytest.raises(ValueError, match="already at version 1"):
        table.put(rows(), 0)


def test_read_ignores_uncommitted_version_files(folder, rows):
    VersionedTable(folder, SCHEMA, "dt").write(rows((day(0), 1)))
    rows((day(8), 8)).write.partitionBy("dt").parquet(
        (folder / "version=1_crashed").path
    )

    table = VersionedTable(folder, SCHEMA, "dt")
    assert collect_sorted_rows(table.read()) == [(day(0), 1)]
    table.write(rows((day(1), 1)))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS[:2]


def test_detects_concurrent_write(folder, rows):
    def simulate_concurrent_write(df):
        VersionedTable(folder, SCHEMA).write(rows((day(0), 1)))
        return df

    table = VersionedTable(folder, SCHEMA, arrange=simulate_concurrent_write)
    with pytest.raises(RuntimeError, match="another job"):
        table.write(rows((day(0), 2)))
    assert collect_sorted_rows(table.read()) == [(day(0), 1)]


def test_cleanup_removes_only_superseded_versions_from_same_run(folder, rows):
    VersionedTable(folder, SCHEMA, "dt").write(rows((day(1), 0)))
    table = VersionedTable(folder, SCHEMA, "dt")
    table.write(rows((day(0), 1)))
    for n in range(2, 6):
        table.write(rows((day(1), n)))
    assert [name[0] for name in folder.partition_values("version")] == [
        "0",
        "1",
        "4",
        "5",
    ]
    assert collect_sorted_rows(table.read()) == [(day(0), 1), (day(1), 5)]


def test_tsv_round_trips_special_characters(spark, folder):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('\\\t\n\rNnte"', repeat=length)
    ]
    records = add_row_ids(zip([None, "null", " padded ", "好😀\x00\u2028\x85", *texts]))
    files = TsvFiles(folder, "id bigint, text string")
    files.write(create_df(spark, files.columns, records))
    assert collect_sorted_rows(files.read()) == records
    assert spark.read.text(folder.path).count() == len(records)


def test_tsv_round_trips_typed_values(spark, folder):
    records = [
        (None, None, None, None, None),
        (-(2**63), Decimal("-0.01"), 5e-324, datetime.min, date.min),
        (
            2**63 - 1,
            Decimal("99999999999999.99"),
            0.1 + 0.2,
            datetime.max,
            date(1582, 10, 10),
        ),
    ]
    files = TsvFiles(
        folder, "n bigint, m decimal(16,2), x double, t timestamp_ntz, d date"
    )
    files.write(create_df(spark, files.columns, records))
    assert collect_sorted_rows(files.read()) == records
    assert ("\t".join([r"\N"] * 5),) in collect_sorted_rows(
        spark.read.text(folder.path)
    )


def test_tsv_read_supports_custom_null_marker(folder):
    Path(folder.path).mkdir()
    Path(folder.path, "part-0").write_text("null\t1\n")
    assert collect_sorted_rows(TsvFiles(folder, SCHEMA, null_mark="null").read()) == [
        (None, 1)
    ]


@pytest.mark.parametrize(
    "record", ["2025-01-06", "2025-01-06\t1\t2", "2025-01-06\tone"]
)
def test_tsv_read_fails_on_malformed_record(folder, record):
    Path(folder.path).mkdir()
    Path(folder.path, "part-0").write_text(record + "\n")
    with pytest.raises(SPARK_EXCEPTIONS, match="damaged"):
        TsvFiles(folder, SCHEMA).read().collect()


def test_upsert_matches_null_keys_and_preserves_unmatched_rows(folder, rows):
    target = FolderTarget(folder, {"served": SCHEMA})
    target.upsert("served", rows((None, 1), (day(0), 1), (day(1), 1)), ["dt"])
    for _ in range(2):
        target.upsert("served", rows((None, 2), (day(1), 2), (day(2), 2)), ["dt"])
        assert collect_sorted_rows(target.read("served")) == [
            (None, 2),
            (day(0), 1),
            (day(1), 2),
            (day(2), 2),
        ]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert folders.create_scratch_folder(spark, "x").path.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(spark, "x")


def test_owned_folder_rejects_existing_path(folder):
    Path(folder.path).mkdir()
    with pytest.raises(FileExistsError):
        folders.OwnedFolder.make(folder)
