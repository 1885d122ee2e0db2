"""Infer a schema from all JSON documents in a column, and parse them with that schema.

A field is inferred as ``bigint`` if all its values are 64-bit integers, ``double`` if all are
numeric, and ``boolean``, struct or array if all share that type. Anything else falls back to
``string``. Nulls are ignored during inference.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tickloom.sources.tables import create_literal_df

# Parquet cannot store an empty struct, so objects that are always empty get a null placeholder.
EMPTY_OBJECT_FIELD = "_empty"

_LEAF_SCHEMA = "struct<field_no: int, number: double>"


def infer_json_type(df: DataFrame, column: str) -> DataType:
    """Infer the common type of all JSON strings in a column using a distributed aggregation."""
    (variant_schema,) = df.agg(
        F.schema_of_variant_agg(F.try_parse_json(column))
    ).first()
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT< ", variant_schema
    )
    return _to_storable_type(DataType.fromDDL(ddl))


def parse_json_as(
    json_col: Column, data_type: DataType, reserved: Iterable[str] = ()
) -> Column:
    """Parse JSON with an inferred type, renaming fields whose names would collide.

    Spark resolves names case-insensitively. When fields collide with one another, the lower-case
    one keeps its name and the others get trailing underscores. Top-level fields that collide with
    a ``reserved`` name are suffixed in the same way.
    """
    return F.from_json(json_col, data_type).cast(
        _disambiguate_field_names(data_type, reserved)
    )


def profile_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Return ``field_path``, ``stored_type``, ``n_values`` and ``mean_value`` per leaf field.

    Fields with only nulls are omitted. ``records`` must have the fields of ``schema`` as columns,
    with the names assigned by :func:`parse_json_as`.
    """
    leaf_fields = list(_iter_leaf_fields(schema, ()))
    field_indices = iter(range(len(leaf_fields)))
    leaf_values = records.select(F.struct("*").alias("record")).select(
        F.inline(
            F.expr(
                _leaf_values_sql(
                    "record",
                    _disambiguate_field_names(schema, ()),
                    field_indices,
                    depth=0,
                )
            )
        )
    )
    field_stats = leaf_values.groupBy("field_no").agg(
        F.count("*").alias("n_values"), F.avg("number").alias("mean_value")
    )
    field_metadata = create_literal_df(
        records.sparkSession,
        [(index, *leaf) for index, leaf in enumerate(leaf_fields)],
        "field_no int, field_path string, stored_type string",
    )
    return field_metadata.join(field_stats, "field_no").drop("field_no")


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            fields = [
                StructField(field.name, _to_storable_type(field.dataType))
                for field in data_type
            ]
            return StructType(fields or [StructField(EMPTY_OBJECT_FIELD, StringType())])
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType))
        case LongType() | BooleanType():
            return data_type
        case NumericType():
            return DoubleType()
    return StringType()


def _disambiguate_field_names(data_type: DataType, reserved: Iterable[str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType, reserved))
    if not isinstance(data_type, StructType):
        return data_type
    new_names, used_names = {}, {"", *reserved}
    for field in sorted(
        data_type.names, key=lambda field: (field != field.lower(), field)
    ):
        name = field
        while name.lower() in used_names:
            name += "_"
        new_names[field] = name
        used_names.add(name.lower())
    return StructType(
        [
            StructField(new_names[f.name], _disambiguate_field_names(f.dataType, ()))
            for f in data_type
        ]
    )


def _iter_leaf_fields(
    data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, path)
    else:
        yield ".".join(path), data_type.simpleString()


def _leaf_values_sql(
    expr: str, data_type: DataType, field_indices: Iterator[int], depth: int
) -> str:
    """Build SQL for an array of the non-null leaf values in ``expr``, tagged by field index."""
    if isinstance(data_type, StructType):
        fields = (
            (f"{expr}.`{field.name.replace('`', '``')}`", field.dataType)
            for field in data_type
        )
        array_sql = f"concat({', '.join(_leaf_values_sql(*field, field_indices, depth) for field in fields)})"
    elif isinstance(data_type, ArrayType):
        element_sql = _leaf_values_sql(
            f"item{depth}", data_type.elementType, field_indices, depth + 1
        )
        array_sql = f"flatten(transform({expr}, item{depth} -> {element_sql}))"
    else:
        numeric_sql = expr if isinstance(data_type, NumericType) else "NULL"
        array_sql = f"array(named_struct('field_no', {next(field_indices)}, 'number', double({numeric_sql})))"
    return f"if({expr} IS NULL, CAST(array() AS array<{_LEAF_SCHEMA}>), {array_sql})"
