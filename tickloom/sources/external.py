"""Tables in external systems, accessed through any Spark connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

JDBC_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class ExternalTable:
    """A table identified by a connector name, such as ``jdbc``, and its connector options."""

    connector: str
    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table and lowercase its column names, which warehouses often uppercase."""
        df = spark.read.format(self.connector).options(**self.all_options).load()
        return df.toDF(*(column.lower() for column in df.columns))

    def append(self, df: DataFrame) -> None:
        """Append rows from all tasks in parallel. In a keyed store, this acts as an upsert."""
        df.write.format(self.connector).options(**self.all_options).mode(
            "append"
        ).save()

    @property
    def all_options(self) -> dict[str, str]:
        """The configured options, merged over large default batch and fetch sizes for JDBC."""
        jdbc_defaults = dict.fromkeys(("batchsize", "fetchsize"), str(JDBC_BATCH_ROWS))
        return {**(jdbc_defaults if self.connector == "jdbc" else {}), **self.options}
