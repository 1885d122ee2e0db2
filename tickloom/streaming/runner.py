"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.keyed_table import KeyedTable, TableSpec
from tickloom.sources.workspace import new_scratch_dir, tidying_up

BATCH_INTERVAL = "1 minute"
_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamRunner:
    """Start streaming queries with a shared checkpoint root and trigger mode.

    Queries stop after processing the available data unless ``continuous`` is set. A checkpoint
    and its outputs must be kept or reset together.
    """

    checkpoint: str
    continuous: bool = False

    def append(
        self, name: str, df: DataFrame, path: str, *partition_columns: str
    ) -> StreamingQuery:
        """Append to a Parquet table exactly once. Readers see only committed batches."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_columns)
        )
        return self._start(name, writer)

    def each_batch(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``write_batch`` with each cached batch and its id. A restart may replay a batch."""

        def write_cached(batch: DataFrame, batch_id: int) -> None:
            try:
                with tidying_up(batch.sparkSession):
                    write_batch(batch.persist(), batch_id)
            finally:
                batch.unpersist()

        return self._start(name, df.writeStream.foreachBatch(write_cached))

    def mirror(
        self, name: str, aggregates: DataFrame, path: str, spec: TableSpec
    ) -> StreamingQuery:
        """Keep a table in sync with a streaming aggregation by appending the updated rows.

        The spec's ``newest`` column must increase with every update, making replays idempotent.
        Rows are appended from the job's own session because a stateful batch's session disables
        adaptive query execution and would write one small file per shuffle partition.
        """
        spark = aggregates.sparkSession
        table = KeyedTable(spark, path, spec)

        def append_updates(updates: DataFrame, _: int) -> None:
            with tidying_up(spark):
                staging_dir = new_scratch_dir(spark, name)
                updates.write.parquet(staging_dir)
                table.append(
                    spark.read.schema(updates.schema)
                    .parquet(staging_dir)
                    .hint("rebalance")
                )

        return self._start(
            name,
            aggregates.writeStream.outputMode("update").foreachBatch(append_updates),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": BATCH_INTERVAL}
            if self.continuous
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        return writer.trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and propagate the error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
