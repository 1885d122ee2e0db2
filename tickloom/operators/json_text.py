"""Strict parsing of JSON string columns.

``from_json`` is permissive: it ignores content after the first value and returns a row of nulls for
malformed input, just as for an empty object. To detect both cases, the text is parsed as the first
element of an array whose second element is a sentinel derived from the text's hash. The sentinel
is parsed as the second element only if the text was exactly one complete value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.columns import compute_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def with_json_object(
    df: DataFrame, input_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``fields`` into ``output_col``, which is null unless the input is one JSON object.

    Field names are case-sensitive. A field of the wrong type becomes null without affecting others.
    """
    text = F.col(input_col)
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(","), _build_sentinel_object(text), F.lit("]")
    )
    values = F.col(output_col)
    is_valid = (F.size(values) == 2) & (
        F.get(values, 1)[_SENTINEL_FIELD] == _seal(text)
    )
    parsed = F.from_json(
        with_sentinel, f"array<{_record_schema_ddl(fields)}>", _STRICT_JSON_OPTIONS
    )
    return compute_once(df, {output_col: parsed}).withColumn(
        output_col, F.when(is_valid, F.get(values, 0))
    )


def with_json_records(
    df: DataFrame, input_col: str, fields: str | None, output_col: str
) -> DataFrame:
    """Parse a JSON object or array of objects into an array of records in ``output_col``.

    Any other input yields null. Without ``fields``, each record is a map from field name to string.
    """
    text = F.col(input_col)
    with_sentinel = F.concat(
        F.lit("["),
        wrap_in_json_array(text),
        F.lit(",["),
        _build_sentinel_object(text),
        F.lit("]]"),
    )
    values = F.col(output_col)
    records = F.get(values, 0)
    is_valid = (
        (F.size(values) == 2)
        & (F.get(F.get(values, 1), 0)[_SENTINEL_FIELD] == _seal(text))
        & (~starts_with_brace(text) | (F.size(records) == 1))
        & F.forall(records, lambda record: record.isNotNull())
    )
    parsed = F.from_json(
        with_sentinel,
        f"array<array<{_record_schema_ddl(fields)}>>",
        _STRICT_JSON_OPTIONS,
    )
    return compute_once(df, {output_col: parsed}).withColumn(
        output_col, F.when(is_valid, records)
    )


def wrap_in_json_array(text: Column) -> Column:
    """Wrap a JSON object in a single-element array, leaving other text unchanged."""
    return F.when(
        starts_with_brace(text), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)


def starts_with_brace(text: Column) -> Column:
    """Check whether the first character after leading JSON whitespace is an opening brace."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def extract_variant_string(value: Column) -> Column:
    """Return the string value of a ``variant`` field, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _record_schema_ddl(fields: str | None) -> str:
    return (
        f"struct<{fields}, {_SENTINEL_FIELD} string>"
        if fields
        else "map<string, string>"
    )


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _build_sentinel_object(text: Column) -> Column:
    return F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), _seal(text), F.lit('"}'))
