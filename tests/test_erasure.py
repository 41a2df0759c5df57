"""Tests that account erasure is complete and preserves unrelated rows, even when interrupted."""

import pytest

from tests.support import (
    at,
    make_click_line,
    list_data_files,
    day,
    create_df,
    add_row_ids,
    make_order,
    make_payment,
    collect_sorted_rows,
    start_line,
    make_upload_line,
    write_tables,
)
from tillhouse.operators.customers import find_closed_accounts
from tillhouse.plans.erasure import Archive, erase_accounts
from tillhouse.sources.day_table import DatePartitionedTable
from tillhouse.sources.files import FileTables

# Account 7 is missing from the latest user snapshot; account 9 is not in any snapshot.
RETAINED_START_ROWS = [
    (start_line("m", uid="8"), day(0)),
    ('{"uid": "7"', day(0)),
    (None, day(2)),
]
TABLES = {
    "user_info": [
        {"id": 7, "dt": day(0)},
        {"id": 8, "dt": day(0)},
        {"id": 8, "dt": day(1)},
    ],
    "start_log": add_row_ids(
        [
            *RETAINED_START_ROWS,
            (start_line("m", uid="007"), day(0)),
            (start_line("m", uid=7), day(1)),
        ]
    ),
    "event_log": add_row_ids(
        [(make_upload_line(uid="7"), day(0)), (make_upload_line(uid="9"), day(0))]
    ),
    "ad_click_log": add_row_ids(
        [(make_click_line("7", "1", at(-9)), at(0)), ("never North Hill 7 1", at(0))]
    ),
    "order_info": [
        make_order(1, 7, at(0)),
        make_order(2, 7, None),
        make_order(3, 8, None),
    ],
    "payment_info": [
        make_payment(1, at(0), user_id=7),
        make_payment(1, at(1), user_id=None),
    ],
}


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    seeded_archive = Archive(spark, tmp_path / "archive")
    seeded_archive.store(FileTables(spark, write_tables(tmp_path / "tables", **TABLES)))
    return seeded_archive


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(spark, archive):
    unaffected_partition = archive.root / "start_log" / f"dt={day(2)}"
    files_before = list_data_files(unaffected_partition)
    assert collect_sorted_rows(
        erase_accounts(archive, find_closed_accounts(archive.read("user_info")))
    ) == [
        ("ad_click_log", day(0), 2, 1, 0, 1),
        ("event_log", day(0), 2, 1, 0, 1),
        ("order_info", None, 2, 0, 1, 2),
        ("order_info", day(0), 1, 0, 1, 1),
        ("payment_info", day(0), 1, 0, 1, 1),
        ("payment_info", day(1), 1, 0, 0, 1),
        ("start_log", day(0), 3, 1, 0, 2),
        ("start_log", day(1), 1, 1, 0, 0),
        ("start_log", day(2), 1, 0, 0, 1),
        ("user_info", day(0), 2, 1, 0, 1),
        ("user_info", day(1), 1, 0, 0, 1),
    ]
    assert list_data_files(unaffected_partition) == files_before
    assert not list_data_files(archive.root / "_erasing")
    assert collect_sorted_rows(archive.read("order_info"), "id", "user_id") == [
        (1, None),
        (2, None),
        (3, 8),
    ]

    files_before = list_data_files(archive.root)
    erase_accounts(archive, create_df(spark, "user_id bigint", [(7,), (7,), (None,)]))
    assert list_data_files(archive.root) == files_before


def test_retry_after_failed_partition_overwrite_preserves_unrelated_rows(
    spark, archive, monkeypatch
):
    accounts_df = create_df(spark, "user_id bigint", [(7,)])
    original_replace_days = DatePartitionedTable.replace_days

    def fail_after_deleting_partitions(table, df, days):
        original_replace_days(table, df.limit(0), days)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            DatePartitionedTable, "replace_days", fail_after_deleting_partitions
        )
        erase_accounts(archive, accounts_df)
    erase_accounts(archive, accounts_df)
    assert collect_sorted_rows(archive.read("start_log")) == add_row_ids(
        RETAINED_START_ROWS
    )
    assert collect_sorted_rows(archive.read("order_info"), "id", "user_id") == [
        (1, None),
        (2, None),
        (3, 8),
    ]
