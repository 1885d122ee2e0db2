"""Message bus backed by either a Kafka cluster or a directory of Parquet files.

Both backends provide a stream of ``msg_id``, ``topic``, ``msg_key``, ``arrived_at`` and
``payload``, and both publish rows of ``msg_key`` and ``payload``.
"""

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import from_epoch_millis, time_literal, utc_now
from tickloom.sources.files import FileSystemClient
from tickloom.sources.outputs import appending
from tickloom.sources.tables import BATCH_BYTES, stream_files

PRICE_TOPIC = "prices"
NEWS_TOPIC = "news"

StartingOffsets = Literal["earliest", "latest"]

_KAFKA_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaBus:
    """A Kafka-backed message bus. The session needs the ``spark-sql-kafka`` package."""

    servers: str
    messages_per_batch: int = 50_000_000
    # Whether a restart fails if messages expired while the stream was stopped.
    fail_on_data_loss: bool = False

    def in_order(self) -> "KafkaBus":
        """Return this bus unchanged, as Kafka already delivers each key's messages in order."""
        return self

    def subscribe(
        self,
        spark: SparkSession,
        topic: str,
        starting_offsets: StartingOffsets = "earliest",
        checkpoint: str = "",
    ) -> DataFrame:
        """Read the topic as a stream. Spark stores the starting offsets in the checkpoint."""
        reader = spark.readStream.format("kafka").options(
            **self.read_options(topic, starting_offsets)
        )
        return self.as_messages(reader.load())

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        """Publish the messages to Kafka with at-least-once delivery."""
        writer = self.as_records(messages_df, topic).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def read_options(
        self, topic: str, starting_offsets: StartingOffsets
    ) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. IDs increase per partition, and therefore per key."""
        return records_df.select(
            (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
                "msg_id"
            ),
            "topic",
            F.col("key").cast("string").alias("msg_key"),
            from_epoch_millis(F.unix_millis("timestamp")).alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def as_records(messages_df: DataFrame, topic: str) -> DataFrame:
        """Convert messages to Kafka records with UTF-8 encoded keys and values."""
        return messages_df.select(
            F.lit(topic).alias("topic"),
            F.col("msg_key").cast("binary").alias("key"),
            F.col("payload").cast("binary").alias("value"),
        )


@dataclass(frozen=True)
class FolderBus:
    """A Parquet-backed message bus for archives, backfills and running without a broker."""

    path: str
    batch_bytes: int | None = BATCH_BYTES

    def in_order(self) -> "FolderBus":
        """Return a copy that reads all pending files per batch, so file order does not matter."""
        return replace(self, batch_bytes=None)

    def subscribe(
        self,
        spark: SparkSession,
        topic: str,
        starting_offsets: StartingOffsets = "earliest",
        checkpoint: str = "",
    ) -> DataFrame:
        """Read the topic as a stream.

        With 'latest', the starting ID is saved in ``checkpoint`` so that restarts reuse it.
        """
        messages_df = stream_files(spark, self.path, "bus_messages", self.batch_bytes)
        if starting_offsets == "latest":
            messages_df = messages_df.where(
                F.col("msg_id") >= self._first_new_id(spark, checkpoint)
            )
        return messages_df.where(F.col("topic") == topic)

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        """Append the messages with their payloads as UTF-8 bytes, preserving any extra columns.

        IDs follow the order of the non-negative ``sequence`` column, if present.
        """
        has_sequence = "sequence" in messages_df.columns
        sequence = (
            F.col("sequence") if has_sequence else F.monotonically_increasing_id()
        )
        envelope = {
            "msg_id": sequence + self._next_id(messages_df.sparkSession),
            "topic": F.lit(topic),
            "arrived_at": time_literal(utc_now()),
            "payload": F.col("payload").cast("binary"),
        }
        appending(messages_df.withColumns(envelope).write).parquet(self.path)

    def _next_id(self, spark: SparkSession) -> int:
        if not FileSystemClient(spark).exists(self.path):
            return 0
        ids_df = spark.read.schema("msg_id bigint").parquet(self.path)
        return ids_df.agg(F.coalesce(F.max("msg_id") + 1, F.lit(0))).first()[0]

    def _first_new_id(self, spark: SparkSession, checkpoint: str) -> int:
        if not checkpoint:
            raise ValueError(
                "starting at the latest message needs the stream's checkpoint folder"
            )
        fs = FileSystemClient(spark)
        marker_path = f"{checkpoint}/first_msg_id"
        if not fs.exists(marker_path):
            fs.write_line(marker_path, str(self._next_id(spark)))
        return int(fs.first_line(marker_path))


Bus = KafkaBus | FolderBus


def open_bus(address: str, fail_on_data_loss: bool = False) -> Bus:
    """Return a ``KafkaBus`` for a ``kafka://host:port,...`` address, otherwise a ``FolderBus``."""
    servers = address.removeprefix("kafka://")
    if servers == address:
        return FolderBus(address)
    return KafkaBus(servers, fail_on_data_loss=fail_on_data_loss)
