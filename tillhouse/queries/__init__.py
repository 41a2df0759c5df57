"""Built-in queries. Each takes a session and a folder of input tables and processes all dates.

Queries whose jobs write tables run in a scratch folder under ``spark.checkpoint.dir`` and return
the job's output. Queries first call :func:`tillhouse.session.apply_tuning_defaults` on the session.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import ads, behaviour, devices, logs, sales, streams, trade

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in (logs, devices, behaviour, trade, sales, ads, streams)
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def names_with_sql() -> list[str]:
    """Return the names of queries with an exact reference implementation in the ``sql`` folder."""
    return [name for name in all_queries() if (_SQL_DIR / f"{name}.sql").is_file()]


def duckdb_sql(name: str) -> str:
    """Return the independent DuckDB reference SQL for the query ``name``."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs (events, clicks, order lines, etc.) to ``query``."""
    shared_ctes = (_SQL_DIR / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
