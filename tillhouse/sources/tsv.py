r"""Lossless TSV reading and writing.

Each record occupies exactly one line, so large files remain splittable. Backslashes, tabs and line
breaks in strings are escaped as ``\\``, ``\t``, ``\n`` and ``\r``. Null is written as ``\N``, which
cannot collide with an escaped string. Database bulk loaders commonly support the same escapes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.sources.day_table import (
    DatePartitionedTable,
    balanced,
    conform_to_schema,
)
from tillhouse.sources.folders import Folder

NULL_MARKER = r"\N"

_ESCAPES = (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"))
# The unused escape \e is a placeholder for an escaped backslash, so it cannot start another escape.
_UNESCAPES = (
    (r"\\", r"\e"),
    (r"\t", "\t"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    (r"\e", "\\"),
)


@dataclass(frozen=True)
class TsvFiles:
    """A folder of TSV files. Reads fail on malformed records."""

    folder: Folder
    columns: str
    null_mark: str = NULL_MARKER

    def read(self) -> DataFrame:
        """Read the files into a DataFrame with the declared schema."""
        lines = self.folder.spark.read.text(self.folder.path)
        return _parse_lines(
            lines, StructType.fromDDL(self.columns).fields, self.null_mark
        )

    def write(self, rows: DataFrame) -> None:
        """Write ``rows`` as TSV files to the folder, which must not already exist."""
        schema = StructType.fromDDL(self.columns)
        lines = _format_rows(
            balanced(conform_to_schema(rows, schema)), schema.fields, self.null_mark
        )
        lines.write.text(self.folder.path)


@dataclass(frozen=True)
class TsvTable(DatePartitionedTable):
    """A date-partitioned table stored as TSV. Reads fail on malformed records."""

    null_mark: str = NULL_MARKER

    def _load(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        lines = reader.schema(f"value string, {self.day_column} date").text(list(paths))
        return _parse_lines(lines, self._record_fields(), self.null_mark)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return _format_rows(rows, self._record_fields(), self.null_mark).write.format(
            "text"
        )

    def _record_fields(self) -> list[StructField]:
        return [field for field in self.schema if field.name != self.day_column]


def _format_rows(
    rows: DataFrame, fields: Sequence[StructField], null_mark: str
) -> DataFrame:
    """Serialize ``fields`` into a TSV line in ``value`` and drop the original columns."""

    def format_field(field: StructField) -> Column:
        text = F.col(field.name).cast("string")
        if isinstance(field.dataType, StringType):
            text = _replace_all(text, _ESCAPES)
        return F.coalesce(text, F.lit(null_mark))

    line = F.concat_ws("\t", *map(format_field, fields))
    return rows.withColumn("value", line).drop(*(field.name for field in fields))


def _parse_lines(
    lines: DataFrame, fields: Sequence[StructField], null_mark: str
) -> DataFrame:
    """Parse the TSV line in ``value`` into typed columns for ``fields`` and drop ``value``."""
    parse_error = F.raise_error(
        F.concat(F.lit("damaged tab-separated record: "), "value")
    )

    def parse_field(index: int, field: StructField) -> Column:
        text = F.col("cells")[index]
        if isinstance(field.dataType, StringType):
            value = F.when(
                text.contains("\\"), _replace_all(text, _UNESCAPES)
            ).otherwise(text)
        else:
            value = F.coalesce(text.try_cast(field.dataType), parse_error)
        return F.when(text != null_mark, value).alias(field.name)

    cells = F.split("value", "\t")
    return (
        lines.withColumn(
            "cells", F.when(F.size(cells) == len(fields), cells).otherwise(parse_error)
        )
        .select(
            *lines.columns,
            *(parse_field(index, field) for index, field in enumerate(fields)),
        )
        .drop("value")
    )


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
