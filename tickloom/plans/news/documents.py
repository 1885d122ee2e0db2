"""Parse and validate raw news documents. A body is a JSON object, an array of objects, or corrupt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickloom.errors import InputError
from tickloom.operators.json_text import (
    wrap_in_json_array,
    starts_with_brace,
    with_json_records,
)
from tickloom.operators.json_types import (
    EMPTY_OBJECT_FIELD,
    infer_json_type,
    parse_json_as,
)
from tickloom.plans.news.pages import ARTICLE_SCHEMA
from tickloom.sources.documents import read_documents
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.workspace import materialise

_POSITION_COLUMNS = ("file_id", "record_no")


def parse_documents(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse each body once into ``shape`` and ``records``, copying corrupt ones to quarantine."""
    is_corrupt = F.col("records").isNull()
    shape = F.when(is_corrupt, "corrupt").when(
        starts_with_brace(F.col("body")), "object"
    )
    parsed = with_json_records(files, "body", ARTICLE_SCHEMA, "records").withColumns(
        {"shape": shape.otherwise("array"), "body": F.when(is_corrupt, F.col("body"))}
    )
    documents = materialise(parsed, "documents")
    overwrite_output(
        documents.where(F.col("shape") == "corrupt").select(files.columns),
        quarantine_path,
    )
    return documents.drop("body")


def records(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per ``record``, numbered from 1 within each file."""
    exploded = documents.select(
        "*", F.posexplode("records").alias("record_no", "record")
    )
    return exploded.withColumn("record_no", F.col("record_no") + 1).drop("records")


def validate_documents(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Report each file's JSON shape and how many records are valid, blank, or valid with no key."""

    def is_valid(record: Column) -> Column:
        return F.coalesce(
            record["title"], record["description"], record["content"]
        ).isNotNull()

    def has_key(record: Column) -> Column:
        return record["title"].isNotNull() & (record["published_at"] != "")

    n_records, n_valid, n_with_key = (
        F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")
        for array_col in (
            "records",
            F.filter("records", is_valid),
            F.filter("records", has_key),
        )
    )
    return parse_documents(files, quarantine_path).select(
        "file_id",
        "shape",
        n_records.alias("n_records"),
        n_valid.alias("n_valid"),
        (n_records - n_valid).alias("n_blank"),
        (n_valid - n_with_key).alias("n_unkeyed"),
    )


def convert_to_parquet(
    spark: SparkSession, source_path: str, output_path: str
) -> DataFrame:
    """Write the JSON records at ``source_path`` to Parquet, inferring a typed column per field."""
    if source_path.rstrip("/") == output_path.rstrip("/"):
        raise InputError(f"the output would replace the documents at {source_path}")
    documents = with_json_records(
        read_documents(spark, source_path), "body", None, "shape"
    )
    valid_df = documents.dropna(subset="shape").select(
        "file_id", wrap_in_json_array(F.col("body")).alias("body")
    )
    schema = infer_json_type(valid_df, "body")
    if not isinstance(getattr(schema, "elementType", None), StructType):
        schema = ArrayType(StructType().add(EMPTY_OBJECT_FIELD, "string"))
    parsed = valid_df.select(
        "file_id",
        parse_json_as(F.col("body"), schema, _POSITION_COLUMNS).alias("records"),
    )
    return overwrite_output(
        records(parsed).select(*_POSITION_COLUMNS, "record.*"), output_path
    )


def get_field_as_text(df: DataFrame, field: str) -> Column:
    """Return a field as a string (JSON for nested values), or null if the column is missing."""
    if field not in df.columns:
        return F.lit(None).cast("string").alias(field)
    is_nested = isinstance(df.schema[field].dataType, ArrayType | StructType)
    return (F.to_json(field) if is_nested else F.col(field).cast("string")).alias(field)
