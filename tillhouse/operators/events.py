"""Parse and flatten event uploads: ``<server time>|{"cm": {common fields}, "et": [events]}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.strict_json import (
    mask_escaped_quotes,
    build_string_fields_ddl,
    with_json_object,
)
from tillhouse.functions.text import as_integer
from tillhouse.sources.schemas import (
    COMMON_COLUMNS,
    COMMON_KEYS,
    EVENT_FIELDS,
    EventField,
)


def parse_uploads(
    lines: DataFrame, common: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into one row, decoding only the requested fields.

    Adds the ``common`` columns ('' if missing), ``server_time`` and ``body`` (null unless the line
    has exactly one pipe delimiter), ``readable`` and ``et``. Each element of ``et`` contains
    ``en``, ``ett`` and the requested ``keys`` of its ``kv``. Non-object elements are null.
    """
    element_ddl = build_string_fields_ddl("en", "ett") + (
        f", kv: struct<{build_string_fields_ddl(*keys)}>" if keys else ""
    )
    return _parse(lines, common, f"struct<{element_ddl}>")


def _parse(lines: DataFrame, common: Sequence[str], element_type: str) -> DataFrame:
    schema = f"et: array<{element_type}>"
    if common:
        schema += f", cm: struct<{build_string_fields_ddl(*(COMMON_KEYS[column] for column in common))}>"
    return with_json_object(_split_at_pipe(lines), "upload", "body", schema).selectExpr(
        *lines.columns,
        *(
            f"coalesce(upload.cm.{COMMON_KEYS[column]}, '') AS {column}"
            for column in common
        ),
        "server_time",
        "body",
        "upload IS NOT NULL AS readable",
        "upload.et",
    )


def _split_at_pipe(lines: DataFrame) -> DataFrame:
    """Add ``server_time`` and ``body``, both null unless there is exactly one non-trailing pipe."""
    server_time, body, remainder = (F.get("parts", index) for index in range(3))
    has_one_pipe = (body != "") & (remainder.isNull() | remainder.rlike(r"\A\|*\z"))
    return lines.withColumn("parts", F.split("line", r"\|", 3)).select(
        *lines.columns,
        F.when(has_one_pipe, server_time).alias("server_time"),
        F.when(has_one_pipe, body).alias("body"),
    )


def parse_events(
    lines: DataFrame,
    event_names: Sequence[str] = (),
    common: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Explode uploads into one row per event, optionally filtered to ``event_names``.

    The output columns are ``log_id``, ``position``, ``dt``, the ``common`` columns,
    ``server_time``, ``event_name``, ``ett`` and a ``kv`` struct of the requested ``keys``, if any.
    """
    event_filter = F.col("event.en").isNotNull()
    if event_names:
        lines = lines.filter(_may_mention(event_names))
        event_filter = F.col("event.en").isin(*event_names)
    return (
        parse_uploads(lines, common, keys)
        .selectExpr("*", "posexplode(et) AS (position, event)")
        .filter(event_filter)
        .select("log_id", "position", "dt", *common, "server_time", "event.*")
        .withColumnRenamed("en", "event_name")
    )


def _may_mention(event_names: Sequence[str]) -> Column:
    """Build a pre-filter to skip JSON parsing for lines that cannot match ``event_names``.

    Allows for names written either literally or with Unicode escapes.
    """
    may_match = F.col("line").contains(r"\u00")
    for name in event_names:
        may_match = F.col("line").contains(f'{name}"') | may_match
    return may_match


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Return one row per upload, even if malformed, with its event list as a string in ``ops``."""
    event_list = F.when(F.col("readable"), F.from_json("body", "et string").et)
    return parse_uploads(lines, COMMON_COLUMNS).select(
        "log_id",
        "dt",
        *COMMON_COLUMNS,
        F.coalesce(event_list, F.lit("")).alias("ops"),
        F.coalesce(F.array_size("et"), F.lit(0)).alias("element_count"),
        F.coalesce("server_time", F.lit("")).alias("server_time"),
    )


def base_events(lines: DataFrame) -> DataFrame:
    """Build the base event table: one row per event, known or unknown, with its name and full JSON.

    Each body is parsed once into an array of strings. Only bodies with escaped quotes are parsed
    again, to distinguish event objects from strings that contain serialised events.
    """
    body = F.col("body")
    has_escaped_quotes = body.contains(r"\"") | body.contains(r"\u0022")
    masked = F.when(
        has_escaped_quotes,
        F.from_json(mask_escaped_quotes(body), "et array<string>").et,
    )
    elements = F.arrays_zip(
        F.col("et").alias("event_json"), F.coalesce(masked, "et").alias("blunt")
    )
    return (
        _parse(lines, COMMON_COLUMNS, "string")
        .select("*", F.posexplode(elements).alias("position", "element"))
        .filter(F.col("element.blunt").startswith('{"'))
        .select(
            "log_id",
            "position",
            "dt",
            *COMMON_COLUMNS,
            F.json_tuple("element.event_json", "en").alias("event_name"),
            "element.event_json",
            "server_time",
        )
        .filter(F.isnotnull("event_name"))
    )


def extract_event_keys(lines: DataFrame, common: Sequence[str] = ()) -> DataFrame:
    """Return each event's ``dt``, ``common`` columns, ``event_name`` and all ``keys`` in ``kv``."""
    uploads = _parse(lines, common, "struct<en: string, kv: map<string, string>>")
    events = uploads.select("dt", *common, F.inline("et")).filter(F.isnotnull("en"))
    return events.selectExpr("dt", *common, "en AS event_name", "map_keys(kv) AS keys")


def event_table(base_df: DataFrame, name: str) -> DataFrame:
    """Build the detail table for event type ``name`` from the base event table."""
    events = base_df.filter(F.col("event_name") == name)
    kv_ddl = build_string_fields_ddl(*get_expected_keys(name))
    parsed = with_json_object(events, "event", "event_json", f"kv: struct<{kv_ddl}>")
    return _select_detail_columns(
        parsed.withColumn("kv", F.col("event.kv")), name, COMMON_COLUMNS
    )


def event_table_from_lines(
    lines: DataFrame, name: str, common: Sequence[str] = COMMON_COLUMNS
) -> DataFrame:
    """Build the same table as :func:`event_table` directly from raw lines, in a single parse."""
    return _select_detail_columns(
        parse_events(lines, [name], common, get_expected_keys(name)), name, common
    )


def get_expected_keys(name: str) -> list[str]:
    """Return the ``kv`` keys read by the detail table for event type ``name``."""
    return [key for field in EVENT_FIELDS[name] for key in field.keys]


def _select_detail_columns(
    events: DataFrame, name: str, common: Sequence[str]
) -> DataFrame:
    def extract_field(field: EventField) -> Column:
        to_column = as_integer if field.data_type == "bigint" else F.col
        return F.coalesce(*(to_column(f"kv.{key}") for key in field.keys)).alias(
            field.column
        )

    event_columns = map(extract_field, EVENT_FIELDS[name])
    return events.select(
        "log_id", "position", "dt", *common, *event_columns, "server_time"
    )
