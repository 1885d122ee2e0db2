"""Read CSV files with provider-specific headers into the input table schemas."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from tickloom.errors import MissingColumnsError
from tickloom.functions.text import null_if_empty
from tickloom.functions.times import parse_exported_time
from tickloom.sources.csv_files import build_csv_reader, read_file_header
from tickloom.sources.files import FileSystemClient
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.tables import SCHEMAS, create_literal_df, get_table_path

_PRICE_COLUMN_MAPPING = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
}
_ROW_ID_COLUMN = "tick_id"

# Header-to-column mappings for common providers, keyed by table.
DEFAULT_HEADER_MAPPINGS = {
    "price_ticks": {"Datetime": "tick_time", "Price": "price", **_PRICE_COLUMN_MAPPING},
    "daily_bars": {"Date": "bar_time", **_PRICE_COLUMN_MAPPING, "Volume": "volume"},
    "minute_bars": {
        "date": "bar_time",
        "1. open": "open_price",
        "2. high": "high_price",
        "3. low": "low_price",
        "4. close": "close_price",
        "5. volume": "volume",
    },
    "index_bars": {
        "date": "raw_date",
        "prix_sp500": "index_price",
        "volume_sp500": "index_volume",
    },
    "policy_rates": {
        "index": "row_label",
        "date": "rate_date",
        "taux_fed": "policy_rate",
    },
}


@dataclass(frozen=True)
class ProviderCsv:
    """A CSV file or directory of CSV files, and its mapping to a table schema.

    ``columns`` maps headers to table columns; unmapped columns are matched by name. Header case
    and order are ignored. ``constants`` supplies columns missing from the files, such as the symbol
    in a single-instrument export. If there is no tick ID column, IDs are generated in read order.
    """

    path: str
    columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read and cast all rows. Empty or malformed values become null; time zones are dropped."""
        fs = FileSystemClient(spark)
        paths_by_header = defaultdict(list)
        for path in fs.matching(
            self.path if fs.is_file(self.path) else f"{self.path}/*.csv"
        ):
            paths_by_header[read_file_header(fs, path)].append(path)
        paths_by_header.pop((), None)
        file_groups = paths_by_header.items() or [((), [self.path])]
        dfs = [
            self._read_alike(spark, table, header, paths)
            for header, paths in file_groups
        ]
        return reduce(
            DataFrame.union, dfs, create_literal_df(spark, [], SCHEMAS[table])
        )

    def import_as(self, spark: SparkSession, table: str, data_dir: str) -> DataFrame:
        """Write the rows as an input table in ``data_dir``, overwriting any previous import."""
        return overwrite_output(
            self.read(spark, table), get_table_path(data_dir, table)
        )

    def _read_alike(
        self, spark: SparkSession, table: str, header: tuple[str, ...], paths: list[str]
    ) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[table])
        csv_names = {name: name for name in schema.names if name not in self.constants}
        csv_names |= {name: csv_name for csv_name, name in self.columns.items()}
        positions = {csv_name.lower(): index for index, csv_name in enumerate(header)}
        if (
            csv_names.get(_ROW_ID_COLUMN) == _ROW_ID_COLUMN
            and _ROW_ID_COLUMN not in positions
        ):
            del csv_names[_ROW_ID_COLUMN]
        if missing := [
            csv_name
            for csv_name in csv_names.values()
            if csv_name.lower() not in positions
        ]:
            raise MissingColumnsError(paths[0], missing, header)

        raw_df = (
            build_csv_reader(spark, header)
            .csv(paths)
            .toDF(*(f"c{i}" for i in range(len(header))))
        )
        exprs = {
            name: F.lit(value).cast("string") for name, value in self.constants.items()
        }
        exprs[_ROW_ID_COLUMN] = F.monotonically_increasing_id().cast("string")
        exprs |= {
            name: F.col(f"c{positions[csv_name.lower()]}")
            for name, csv_name in csv_names.items()
        }
        return raw_df.select(
            [_cast_to_field_type(exprs[column.name], column) for column in schema]
        )


def _cast_to_field_type(raw_value: Column, target_field: StructField) -> Column:
    is_temporal = isinstance(target_field.dataType, DateType | TimestampNTZType)
    value = parse_exported_time(raw_value) if is_temporal else null_if_empty(raw_value)
    return value.try_cast(target_field.dataType).alias(target_field.name)
