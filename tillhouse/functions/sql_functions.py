"""SQL functions for querying raw event log lines."""

from pyspark.sql import SparkSession

from tillhouse.functions.strict_json import (
    QUOTE_ESCAPE_PATTERN,
    escape_negative_zeros_sql,
    json_member_sql,
    restore_negative_zeros_sql,
)

# Split a line into server time and JSON body. The result is null unless the line contains exactly
# one pipe delimiter, ignoring trailing pipes.
_LINE_PARTS_SQL = r"""get(filter(
  array(split(line, r'\|', 3)),
  parts -> get(parts, 1) != '' AND replace(coalesce(get(parts, 2), ''), '|') = ''
), 0)"""
_JSON_BODY_SQL = escape_negative_zeros_sql(f"get({_LINE_PARTS_SQL}, 1)")
_FIELD_LOOKUP_SQL = rf"""CASE
  WHEN section = 'cm' THEN {json_member_sql(_JSON_BODY_SQL, "cm", "map<string, string>")}[key]
  WHEN section = '' AND key = '' THEN get({_LINE_PARTS_SQL}, 0)
  WHEN section = 'et' AND key = '' THEN CASE
    -- A string that merely spells out events is no event list. It needs escaped quotes to do so.
    WHEN NOT (contains(line, r'\"') OR contains(line, r'\u0022'))
      OR {json_member_sql(_JSON_BODY_SQL, "et", "array<string>")} IS NOT NULL
    THEN {json_member_sql(_JSON_BODY_SQL, "et", "string")}
  END
END"""

_LOG_FIELD_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION log_field(line STRING, section STRING, key STRING)
RETURNS STRING
RETURN coalesce({restore_negative_zeros_sql(_FIELD_LOOKUP_SQL)}, '')
"""

_WRAPPED_EVENT_LIST_SQL = escape_negative_zeros_sql("""'{"et":' || event_list || '}'""")

_SPLIT_EVENTS_DDL = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION split_events(event_list STRING)
RETURNS ARRAY<STRUCT<event_name: STRING, event_json: STRING>>
RETURN filter(
  zip_with(
    {json_member_sql(_WRAPPED_EVENT_LIST_SQL, "et", "array<string>")},
    -- Without its escaped quotes, a string that spells out an event no longer looks like one.
    if(
      contains(event_list, r'\"') OR contains(event_list, r'\u0022'),
      from_json(regexp_replace(event_list, r'{QUOTE_ESCAPE_PATTERN}', '_'), 'array<string>'),
      array()
    ),
    (element, blunt) -> named_struct(
      'event_name',
      if(blunt NOT LIKE '{{"%', NULL, {restore_negative_zeros_sql("from_json(element, 'en string').en")}),
      'event_json',
      {restore_negative_zeros_sql("element")}
    )
  ),
  event -> event.event_name IS NOT NULL
)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``log_field`` and ``split_events`` as temporary functions in this session.

    ``log_field(line, 'cm', key)`` extracts a common field, ``log_field(line, 'et', '')`` the event
    list and ``log_field(line, '', '')`` the server time; any failure returns ``''``.
    ``split_events(event_list)`` returns an array of ``(event_name, event_json)`` structs, which
    ``inline`` can explode into rows. Both are SQL UDFs, so Spark inlines them into the query.
    """
    spark.sql(_LOG_FIELD_DDL)
    spark.sql(_SPLIT_EVENTS_DDL)
