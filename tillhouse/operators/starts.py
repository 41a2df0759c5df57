"""Parsing and flattening app start logs, which have one JSON object per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.strict_json import build_string_fields_ddl, with_json_object
from tillhouse.sources.schemas import COMMON_COLUMNS, COMMON_KEYS, START_COLUMNS


def parse_starts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line, adding the requested ``columns`` and a ``readable`` flag.

    A missing field is null, as are all fields of a line that is not a single valid JSON object.
    Fields that are not requested are validated but never decoded.
    """
    json_keys = {column: COMMON_KEYS.get(column, column) for column in columns}
    parsed = with_json_object(
        lines, "start", "line", build_string_fields_ddl(*json_keys.values())
    )
    return parsed.selectExpr(
        *lines.columns,
        *(f"start.{key} AS {column}" for column, key in json_keys.items()),
        "start IS NOT NULL AS readable",
    )


def build_start_details(lines: DataFrame) -> DataFrame:
    """Build the start detail table, keeping every line, including failed and duplicate starts."""
    columns = COMMON_COLUMNS + START_COLUMNS
    return parse_starts(lines, columns).select("log_id", "dt", *columns)
