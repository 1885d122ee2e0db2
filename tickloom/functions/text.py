"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UTF8_CHAR_BYTES = 4


def contains_any(text: Column, *phrases: str) -> Column:
    """Check whether the text contains any of the phrases; false for null.

    Matching is case-insensitive for ASCII only. Lowercasing would also fold characters such as
    the Kelvin sign.
    """
    pattern = "(?i)" + "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return F.coalesce(text.rlike(pattern), F.lit(False))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate text to at most ``max_bytes`` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")
    lengths = range(max_bytes, max_bytes - _MAX_UTF8_CHAR_BYTES, -1)
    return F.coalesce(
        *(
            F.try_validate_utf8(F.substring(encoded, 1, n).cast("string"))
            for n in lengths
        )
    )


def name_based_uuid(*parts: Column) -> Column:
    """Build a deterministic version 3 UUID from ``parts``, so task retries produce the same ids."""
    return F.regexp_replace(
        F.md5(F.concat_ws("/", *parts)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-3$3-8$4-$5",
    )


def json_object(**fields: Column) -> Column:
    """Serialise the given fields as a JSON object, including null fields."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})
