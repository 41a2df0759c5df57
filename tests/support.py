"""Helpers for building test data and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import FileTables
from tillhouse.sources.folders import Folder
from tillhouse.sources.schemas import INPUT_TABLE_SCHEMAS

MONDAY = date(2025, 1, 6)

_JSON_COLUMNS = ("event_json", "ops")


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def at(offset: int, **timedelta_kwargs: float) -> datetime:
    """Return midnight on ``day(offset)`` plus the given time delta."""
    return datetime.combine(day(offset), datetime.min.time()) + timedelta(
        **timedelta_kwargs
    )


def epoch_ms(timestamp: datetime) -> int:
    return round(timestamp.replace(tzinfo=UTC).timestamp() * 1000)


def start_line(mid: str | None, **fields: object) -> str:
    return json.dumps({"mid": mid, "en": "start", **fields})


def make_event(name: str, ett: object = "1", **kv: object) -> dict:
    return {"ett": ett, "en": name, "kv": kv}


def make_upload_line(
    *events: object, server_time: object = 1736121600000, **common: object
) -> str:
    return f"{server_time}|{json.dumps({'cm': {'mid': 'm1', **common}, 'et': events})}"


def make_click_line(
    user_id: str, ad_id: str, click_time: datetime, place: str = "North Hill"
) -> str:
    return f"{click_time:%Y%m%d%H%M} {place} {user_id} {ad_id}"


def make_order(
    order_id: int,
    user_id: int | None,
    create_time: datetime | None,
    **overrides: object,
) -> dict:
    defaults = {"total_amount": Decimal("10.00"), "order_status": "1"}
    return {
        "id": order_id,
        "user_id": user_id,
        "create_time": create_time,
        **defaults,
        **overrides,
    }


def make_order_line(order_id: int | None, sku: int | None, **overrides: object) -> dict:
    defaults = {"id": 1, "order_price": Decimal("2.50"), "sku_num": 2}
    return {"order_id": order_id, "sku_id": sku, **defaults, **overrides}


def make_payment(
    order_id: int | None, paid_at: datetime | None, amount="10.00", **overrides: object
) -> dict:
    payment_fields = {
        "total_amount": amount and Decimal(amount),
        "payment_time": paid_at,
    }
    return {"id": 1, "order_id": order_id, "user_id": 1, **payment_fields, **overrides}


def create_arrow_table(columns: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Create an Arrow table from tuples or mappings, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, columns: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame, where ``columns`` is a DDL schema or the name of an input table."""
    columns = INPUT_TABLE_SCHEMAS.get(columns, columns)
    return spark.createDataFrame(
        create_arrow_table(columns, rows), StructType.fromDDL(columns)
    )


def add_row_ids(rows: Iterable[tuple], first: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, first)]


def write_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


class FileStreamSource:
    """File-based streaming source that lets tests append to input tables one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.folder = folder
        self.tables = FileTables(spark, str(folder))
        self._numbers = count(1)

    def add(self, name: str, rows: Iterable[tuple | Mapping]) -> None:
        """Append a file to the table with a later modification time than all previous files."""
        file_number = next(self._numbers)
        path = self.folder / f"{name}.parquet" / f"{file_number}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(INPUT_TABLE_SCHEMAS[name], rows), path)
        os.utime(path, (file_number, file_number))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream with one file per micro-batch."""
        return self.tables.stream(name, files_per_batch=1)


def delete_last_commit(folder: Folder) -> None:
    """Simulate a crash between the last batch's writes and its commit, forcing a replay on restart."""
    commits_dir = Path(folder.path) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def list_data_files(folder: Folder) -> set[str]:
    """Recursively list the data files in ``folder``. Each write generates new file names."""
    return {
        str(path.relative_to(folder.path)) for path in Path(folder.path).rglob("part-*")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str | Path, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement)


def assert_matches_sql(
    result_df: DataFrame, data_dir: str | Path, statement: str
) -> None:
    """Assert that columns and rows match DuckDB's, comparing JSON by value and doubles to ten significant digits."""

    def normalize_value(column: str, value: object) -> object:
        if column in _JSON_COLUMNS and value.startswith(("{", "[")):
            return json.dumps(json.loads(value), sort_keys=True)
        return f"{value + 0.0:.10g}" if isinstance(value, float) else value

    expected = run_sql(data_dir, statement)
    assert result_df.columns == expected.columns
    actual_rows, expected_rows = (
        Counter(tuple(map(normalize_value, result_df.columns, row)) for row in rows)
        for rows in (result_df.collect(), expected.fetchall())
    )
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
