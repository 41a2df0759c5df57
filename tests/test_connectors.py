"""Tests for JDBC (using the embedded Derby bundled with Spark) and Kafka record decoding."""

import uuid
from datetime import UTC

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.support import (
    at,
    day,
    create_df,
    make_order,
    make_order_line,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse.days import DayRange
from tillhouse.plans import trade
from tillhouse.sources.jdbc import Database, JdbcTables, JdbcTarget
from tillhouse.sources.kafka import decode_click_records

SERVED = "ad string, brand bigint, n bigint"


@pytest.fixture
def database(spark, tmp_path):
    system = spark._jvm.java.lang.System
    system.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.fixture
def source(spark, database):
    """Create source tables with unquoted column names, as in a shop's operational database."""
    database.execute(
        """CREATE TABLE order_info (
             id BIGINT, total_amount DECIMAL(16, 2), order_status CLOB, user_id BIGINT,
             payment_way CLOB, out_trade_no CLOB, create_time TIMESTAMP, operate_time TIMESTAMP)""",
        """CREATE TABLE order_detail (
             id INT, order_id BIGINT, sku_id BIGINT, sku_name CLOB, order_price DECIMAL(10, 2),
             sku_num INT)""",
        """CREATE TABLE user_info (
             id BIGINT, name CLOB, birthday DATE, gender CLOB, email CLOB, user_level CLOB,
             create_time TIMESTAMP)""",
        "CREATE TABLE base_category1 (id BIGINT, name CLOB)",
        "INSERT INTO user_info (id) VALUES (1)",
    )
    orders = [
        make_order(1, 7, at(-1), operate_time=at(0)),
        make_order(2, 8, at(0)),
        make_order(3, 9, at(1)),
    ]
    order_lines = [make_order_line(n % 3 + 1, n, id=n) for n in range(9)] + [
        make_order_line(2, 99, id=None)
    ]
    database.write(create_df(spark, "order_info", orders), "order_info", "append")
    database.write(
        create_df(spark, "order_detail", order_lines), "order_detail", "append"
    )
    return JdbcTables(database, snapshot_day=day(0))


def read_serving_rows(database: Database) -> list[tuple]:
    return collect_sorted_rows(database.read("served"), "ad", "brand", "n")


def test_partitioned_jdbc_read_returns_all_rows(source):
    order_lines_df = source.table("order_detail")
    assert "numPartitions=3" in get_physical_plan(order_lines_df)
    assert order_lines_df.count() == 10
    assert source.table("base_category1").count() == 0


def test_daily_extracts_from_jdbc_source(source):
    days = DayRange.of(day(0))
    order_lines_df = trade.extract(source, "order_detail", days)
    assert collect_sorted_rows(order_lines_df, "sku_id", "user_id") == [
        (1, 8),
        (4, 8),
        (7, 8),
        (99, 8),
    ]
    assert "*GreaterThanOrEqual(ORDER_ID,2)" in get_physical_plan(order_lines_df)
    orders_df = trade.extract(source, "order_info", days)
    assert collect_sorted_rows(orders_df, "id", "dt") == [(1, day(0)), (2, day(0))]
    assert collect_sorted_rows(
        trade.extract(source, "user_info", days), "id", "dt"
    ) == [(1, day(0))]


def test_upsert_and_replace(spark, database):
    target = JdbcTarget(database)
    keys = ["ad", "brand"]
    target.upsert(
        "served", create_df(spark, SERVED, [("a", None, 1), ("a", 1, 1)]), keys
    )
    for _ in range(2):
        target.upsert(
            "served", create_df(spark, SERVED, [("a", None, 2), ("b", 1, 2)]), keys
        )
        assert read_serving_rows(database) == [("a", None, 2), ("a", 1, 1), ("b", 1, 2)]

    target.replace("served", create_df(spark, SERVED, [("c", 3, 3)]))
    assert read_serving_rows(database) == [("c", 3, 3)]
    tables_df = database.read("SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert collect_sorted_rows(tables_df, "TABLENAME") == [("SERVED",)]


def test_upsert_supports_null_and_arbitrary_length_string_keys(spark, database):
    ads = [None, "", "null", "x" * 40_000, "x" * 40_000 + "y"]
    for n in (1, 2):
        df = create_df(spark, SERVED, [(ad, 1, n) for ad in ads])
        JdbcTarget(database).upsert("served", df, ["ad"])
    assert read_serving_rows(database) == [(ad, 1, 2) for ad in ads]


def test_jdbc_reruns_preserve_existing_snapshots(source, database, warehouse):
    database.execute(
        """CREATE TABLE sku_info (
             id BIGINT, spu_id BIGINT, price DECIMAL(16, 2), sku_name CLOB, sku_desc CLOB,
             weight DOUBLE, tm_id BIGINT, category3_id BIGINT, create_time TIMESTAMP)""",
        "INSERT INTO sku_info (id) VALUES (1)",
        "INSERT INTO base_category1 (id) VALUES (1)",
    )
    table_names = ["user_info", "sku_info", "base_category1"]
    for first, last in [(0, 0), (1, 1), (2, 2), (0, 2), (1, 1)]:
        days = DayRange(day(first), day(last))
        trade.import_tables(
            warehouse, JdbcTables(database, days.last), days, table_names
        )
        trade.load_staged(warehouse, days, table_names)
        trade.clean_details(warehouse, days)
        database.execute(*(f"UPDATE {name} SET id = id + 1" for name in table_names))

    layers = (warehouse.staged_trade, warehouse.raw_trade)
    for table in [
        *(layer[name] for layer in layers for name in table_names),
        warehouse.trade[table_names[0]],
    ]:
        assert collect_sorted_rows(table.read(), "dt", "id") == [
            (day(0), 1),
            (day(1), 2),
            (day(2), 3),
        ]


def test_failed_upsert_rolls_back(spark, database):
    target = JdbcTarget(database)
    target.upsert("served", create_df(spark, SERVED, [("a", 1, 1)]), ["ad"])
    database.execute('ALTER TABLE served ADD CHECK ("n" > 0)')
    with pytest.raises(Py4JJavaError):
        target.upsert("served", create_df(spark, SERVED, [("a", 1, -1)]), ["ad"])
    assert read_serving_rows(database) == [("a", 1, 1)]


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        JdbcTarget(database).replace(
            "served; DROP TABLE x", create_df(spark, SERVED, [])
        )


def test_decodes_kafka_records_to_click_lines_with_utc_timestamps(spark):
    timestamp = at(0, hours=1, milliseconds=5)
    records = [
        (partition, 7, "好".encode(), timestamp.replace(tzinfo=UTC), 1)
        for partition in (0, 1)
    ]
    schema = "partition int, offset bigint, value binary, timestamp timestamp, timestampType int"
    lines_df = decode_click_records(create_df(spark, schema, records))
    assert collect_sorted_rows(lines_df) == [
        (7, "好", timestamp),
        (2**48 + 7, "好", timestamp),
    ]
    create_time_records = [(*record[:-1], 0) for record in records]
    with pytest.raises(SparkRuntimeException, match="LogAppendTime"):
        decode_click_records(create_df(spark, schema, create_time_records)).collect()
