"""JDBC source for the trade database and JDBC sink for serving tables."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import (
    CATEGORY_TABLES,
    SNAPSHOT_TABLES,
    TRADE_TABLE_SCHEMAS,
)

# Spark writes strings as large objects (CLOBs), which databases can neither index nor compare.
# Keys that include a string column are matched on their SHA-256 digest, stored in this column.
_KEY_DIGEST = "key_digest"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection options and a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str, **options: object) -> DataFrame:
        """Read a table over JDBC. Filters are pushed down to the database."""
        reader = self.spark.read.format("jdbc").options(
            **self.options, preferTimestampNTZ=True
        )
        return reader.load(url=self.url, dbtable=table, **options)

    def write(self, rows: DataFrame, table: str, mode: str, **options: object) -> None:
        """Write ``rows`` to ``table`` in parallel."""
        writer = rows.write.format("jdbc").options(
            **self.options, numPartitions=self.connections
        )
        writer.save(mode=mode, url=self.url, dbtable=table, **options)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class JdbcTables:
    """A JDBC source of trade tables, each read in parallel by ``id`` range.

    A live database holds only the current users, products and categories. User and product tables
    without a ``dt`` column are treated as the snapshot for ``snapshot_day``.
    """

    database: Database
    snapshot_day: date

    def table(self, name: str) -> DataFrame:
        """Read the table and cast it to its declared schema."""
        schema = StructType.fromDDL(TRADE_TABLE_SCHEMAS[name])
        df = self.database.read(name, **self._id_ranges(name))
        if name in SNAPSHOT_TABLES and not self.keeps_history(name):
            df = df.withColumn("dt", F.lit(self.snapshot_day))
        return df.select(
            *(
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in schema
            )
        )

    def keeps_history(self, name: str) -> bool:
        """Return whether the table retains history for past dates."""
        if name in SNAPSHOT_TABLES:
            return "dt" in map(str.lower, self.database.read(name).columns)
        return name not in CATEGORY_TABLES

    def _id_ranges(self, name: str) -> dict[str, object]:
        bounds_query = (
            f"(SELECT min(id) AS low_id, max(id) AS high_id FROM {name}) id_range"
        )
        min_id, max_id = self.database.read(bounds_query).first()
        if min_id is None:
            return {}
        return {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": self.database.connections,
        }


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC sink for serving tables. Missing tables are created automatically.

    Rows are written to a staging table and then applied in a single transaction, so each change is
    atomic. A table with string key columns, of any length, gets an extra ``key_digest`` column,
    which is the column to index.
    """

    database: Database

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` into ``table``, replacing existing rows that match on ``keys``."""
        if any(dtype == "string" for name, dtype in rows.dtypes if name in keys):
            parts = F.array(*(F.col(key).cast("string") for key in keys))
            rows, keys = rows.withColumn(_KEY_DIGEST, F.sha2(F.to_json(parts), 256)), [
                _KEY_DIGEST
            ]
        has_null = rows.agg(
            *(F.bool_or(F.isnull(key)).alias(key) for key in keys)
        ).first()

        def build_key_predicate(key: str) -> str:
            target = f"{table}.{self._quoted(key)}"
            source = f"s.{self._quoted(key)}"
            null_clause = (
                f" OR ({target} IS NULL AND {source} IS NULL)" if has_null[key] else ""
            )
            return f"({target} = {source}{null_clause})"

        # Keys without nulls use plain equality so the database can use an index or a hash join.
        predicate = " AND ".join(map(build_key_predicate, keys))
        with self._staged(table, rows) as staging:
            self.database.execute(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {predicate})",
                self._insert(table, staging, rows.columns),
            )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the contents of ``table`` with ``rows``."""
        with self._staged(table, rows) as staging:
            insert_sql = self._insert(table, staging, rows.columns)
            self.database.execute(f"DELETE FROM {table}", insert_sql)

    @contextmanager
    def _staged(self, table: str, rows: DataFrame) -> Iterator[str]:
        if not re.fullmatch(r"\w+(\.\w+)?", table):
            raise ValueError(f"{table!r} is not a plain table name")
        digest_options = {"createTableColumnTypes": f"{_KEY_DIGEST} VARCHAR(64)"}
        options = digest_options if _KEY_DIGEST in rows.columns else {}
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        self.database.write(rows.limit(0), table, "ignore", **options)
        self.database.write(rows.limit(0), staging, "errorifexists", **options)
        try:
            self.database.write(rows, staging, "append")
            yield staging
        finally:
            self.database.execute(f"DROP TABLE {staging}")

    def _insert(self, table: str, staging: str, columns: Sequence[str]) -> str:
        column_list = ", ".join(map(self._quoted, columns))
        return (
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging}"
        )

    def _quoted(self, column: str) -> str:
        is_mysql = self.database.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
        return f"`{column}`" if is_mysql else f'"{column}"'
