"""Strict JSON object parsing that tolerates schema mismatches in individual fields.

Spark's JSON parsers stop after the first value, so they accept concatenated records and trailing
garbage. To detect these, the input is wrapped in an array with a sentinel appended. The input is
exactly one value if and only if the sentinel is parsed as the second of two elements. Each process
generates its own random sentinel, so input data cannot forge it.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField

# Matches an escaped quote or backslash in a JSON string.
QUOTE_ESCAPE_PATTERN = r'\\(["\\]|u0022)'

_END_SENTINEL = f"_end_{secrets.token_hex(8)}"
_WRAPPER_PREFIX = '{"_framed": ['
_WRAPPER_SUFFIX = f', {{"{_END_SENTINEL}": true}}]}}'

# Spark normalizes -0 to 0, so substitute a numeric placeholder and restore it after parsing.
_NEGATIVE_ZERO_PATTERN = r"-0(?<![eE]-0)(?=\s*[,}\]])"
_NEGATIVE_ZERO_PLACEHOLDER = f"-1{secrets.randbelow(10**24):024}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields_ddl: str
) -> DataFrame:
    """Parse ``json_col`` into a new ``struct<fields_ddl>`` column named ``output_col``.

    The result is null unless the input is exactly one JSON object. A field or array element that
    does not match the schema becomes null without affecting its siblings. Only records with such a
    mismatch or a negative zero are reparsed, one nesting level at a time.
    """
    element_schema = f"struct<{fields_ddl}, {_END_SENTINEL}: boolean>"
    wrapped_json = F.concat(F.lit(_WRAPPER_PREFIX), json_col, F.lit(_WRAPPER_SUFFIX))
    parsed = F.from_json(
        wrapped_json,
        f"_framed array<{element_schema}>, _misfit string",
        _STRICT_JSON_OPTIONS,
    )

    has_negative_zero = F.col(json_col).contains("-0") & F.col(json_col).rlike(
        _NEGATIVE_ZERO_PATTERN
    )
    is_single_object = F.expr(
        f"{_parse_single_object_sql(json_col, '_none: string')} IS NOT NULL"
    )
    reparsed = _parse_by_level(
        F.expr(escape_negative_zeros_sql(json_col)),
        DataType.fromDDL(f"struct<{fields_ddl}>"),
    )
    fallback = F.when(is_single_object, reparsed)

    def unwrap(wrapper: Column) -> Column:
        elements = wrapper["_framed"]
        is_single_value = (F.size(elements) == 2) & F.get(elements, 1)[_END_SENTINEL]
        fast_path = F.when(
            is_single_value, F.get(elements, 0).dropFields(_END_SENTINEL)
        )
        return F.when(
            wrapper["_misfit"].isNotNull() | has_negative_zero, fallback
        ).otherwise(fast_path)

    # Use a generator (explode_outer) so each record is parsed once. The optimizer would inline a
    # plain projection into every downstream filter on one of the struct's fields.
    return df.select(
        "*", F.explode_outer(F.transform(F.array(parsed), unwrap)).alias(output_col)
    )


def json_member_sql(json_expr: str, key: str, data_type: str) -> str:
    """Build SQL that extracts the field ``key`` from ``json_expr``, for use in SQL functions.

    The result is null unless the input is one JSON object whose field fully matches ``data_type``.
    """
    return f"{_parse_single_object_sql(json_expr, f'{key}: {data_type}')}.{key}"


def escape_negative_zeros_sql(json_expr: str) -> str:
    """Build SQL that replaces each -0 in ``json_expr`` with a placeholder that survives parsing.

    Apply :func:`restore_negative_zeros_sql` to the parsed values to reverse it.
    """
    return f"regexp_replace({json_expr}, r'{_NEGATIVE_ZERO_PATTERN}', '{_NEGATIVE_ZERO_PLACEHOLDER}')"


def restore_negative_zeros_sql(value_expr: str) -> str:
    """Build SQL that reverses :func:`escape_negative_zeros_sql` in a parsed value."""
    return f"replace({value_expr}, '{_NEGATIVE_ZERO_PLACEHOLDER}', '-0')"


def mask_escaped_quotes(json_text: Column) -> Column:
    """Replace escaped quotes and backslashes with underscores, preserving the JSON structure.

    When parsed as strings, a nested object and a string-encoded object look the same. Masking
    makes them distinguishable, provided the object has at least one field.
    """
    return F.regexp_replace(json_text, QUOTE_ESCAPE_PATTERN, "_")


def build_string_fields_ddl(*field_names: str) -> str:
    """Build the DDL for string-typed struct fields, which accept any JSON value."""
    return ", ".join(f"`{name}`: string" for name in field_names)


def _parse_single_object_sql(json_expr: str, fields_ddl: str) -> str:
    schema = (
        f"_framed array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>, _misfit string"
    )
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in _STRICT_JSON_OPTIONS.items()
    )
    parsed = f"from_json('{_WRAPPER_PREFIX}' || {json_expr} || '{_WRAPPER_SUFFIX}', '{schema}', map({options}))"
    is_valid = f"t._misfit IS NULL AND size(t._framed) = 2 AND get(t._framed, 1).{_END_SENTINEL}"
    return f"get(get(filter(array({parsed}), t -> {is_valid}), 0)._framed, 0)"


def _parse_by_level(json_text: Column, schema: DataType) -> Column:
    """Parse a valid JSON object's fields as strings, then recursively parse nested objects."""
    if isinstance(schema, MapType):
        return F.from_json(_restore_negative_zeros(json_text), schema)

    def parse_value(raw: Column, masked: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StringType):
            return _restore_negative_zeros(raw)
        return F.when(masked.startswith('{"'), _parse_by_level(raw, data_type))

    def parse_field(raw_and_masked: Column, field: StructField) -> Column:
        raw = raw_and_masked[0][field.name]
        masked = raw_and_masked[1][field.name]
        data_type = field.dataType
        if isinstance(data_type, ArrayType):
            return F.zip_with(
                raw, masked, lambda a, b: parse_value(a, b, data_type.elementType)
            )
        return parse_value(raw, masked, data_type)

    def build_struct(raw_and_masked: Column) -> Column:
        return F.struct(
            *(parse_field(raw_and_masked, field).alias(field.name) for field in schema)
        )

    string_schema = ", ".join(
        f"`{field.name}` {'array<string>' if isinstance(field.dataType, ArrayType) else 'string'}"
        for field in schema
    )
    raw_and_masked = F.array(
        F.from_json(json_text, string_schema),
        F.from_json(mask_escaped_quotes(json_text), string_schema),
    )
    return F.transform(F.array(raw_and_masked), build_struct)[0]


def _restore_negative_zeros(text: Column) -> Column:
    return F.replace(text, F.lit(_NEGATIVE_ZERO_PLACEHOLDER), F.lit("-0"))
