"""Convert JSON documents to Parquet using schema inference."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.json_text import with_json_object
from tickloom.operators.json_types import (
    EMPTY_OBJECT_FIELD,
    infer_json_type,
    profile_fields,
    parse_json_as,
)
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.workspace import materialise


class TypedStore(NamedTuple):
    """The stored documents and a profile of their inferred fields."""

    rows: DataFrame
    fields: DataFrame


def write_typed_documents(
    documents: DataFrame, output_path: str, quarantine_path: str
) -> TypedStore:
    """Write one row per ``body`` that is a single valid JSON object, overwriting ``output_path``.

    Numeric types, nested objects and arrays are preserved regardless of the number of fields.
    All other documents are written to ``quarantine_path`` with their original columns.
    """
    flagged_df = with_json_object(
        documents, "body", f"{EMPTY_OBJECT_FIELD} string", "_parsed"
    )
    flagged_df = flagged_df.select(
        *documents.columns, F.col("_parsed").isNotNull().alias("_is_whole")
    )
    flagged_df = materialise(flagged_df, "checked-documents")
    overwrite_output(
        flagged_df.where("NOT _is_whole").drop("_is_whole"), quarantine_path
    )

    valid_df = flagged_df.where("_is_whole")
    schema = infer_json_type(valid_df, "body")
    if not isinstance(schema, StructType):
        schema = StructType().add(EMPTY_OBJECT_FIELD, "string")
    df = overwrite_output(
        valid_df.select(F.inline(F.array(parse_json_as(F.col("body"), schema)))),
        output_path,
    )
    return TypedStore(df, profile_fields(df, schema))
