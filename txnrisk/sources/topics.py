"""The transaction topic, backed by either Kafka or a folder of Parquet files.

Both implementations publish ``(msg_key, msg_value)`` rows and return a stream with the ``MESSAGES``
schema, so every streaming job runs on either.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)

from txnrisk.sources import storage

_MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "arrived_at", "msg_key", "msg_value")
# Spark puts partition columns last. A stream that starts on an empty folder must declare the same order.
_STORED_MESSAGES_SCHEMA = "msg_offset bigint, arrived_at timestamp, msg_key binary, msg_value binary, msg_partition int"


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the ``MESSAGES`` schema."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the classpath."""

    servers: str
    name: str = "transactions"

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "latest",
        max_records_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream messages from ``starting_offsets`` on the first run, and from the checkpoint on later runs."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(max_records_per_batch)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages in per-key order. Kafka partitions by key, so each key is written by a single task."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.compression.type": "snappy",
        }
        indexed_df = messages_df.select(
            "msg_key", "msg_value", monotonically_increasing_id().alias("place")
        )
        records_df = (
            indexed_df.repartition("msg_key")
            .sortWithinPartitions("place")
            .drop("place")
            .toDF("key", "value")
        )
        records_df.write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A folder of Parquet files that emulates a Kafka topic, with one subfolder per partition."""

    path: str
    partitions: int = 3

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return (
            spark.read.schema(_STORED_MESSAGES_SCHEMA)
            .parquet(self.path)
            .select(*_MESSAGE_COLUMNS)
        )

    def stream(
        self, spark: SparkSession, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing messages from the beginning, then new ones as they arrive. The topic may be empty."""
        storage.create_folder(spark, self.path)
        reader = spark.readStream.schema(_STORED_MESSAGES_SCHEMA)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.path).select(*_MESSAGE_COLUMNS)

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages, hash-partitioned by key. Offsets increase in row order but are not contiguous.

        Every task writes to every partition folder, so a hot key does not cause task skew.
        """
        spark = messages_df.sparkSession
        topic_exists = storage.exists(spark, self.path)
        next_offset = (
            self.read(spark).agg(F.max("msg_offset") + 1).first()[0]
            if topic_exists
            else None
        )
        records_df = messages_df.select(
            (monotonically_increasing_id() + (next_offset or 0)).alias("msg_offset"),
            pmod(F.hash("msg_key"), lit(self.partitions)).alias("msg_partition"),
            current_timestamp().alias("arrived_at"),
            "msg_key",
            "msg_value",
        )
        records_df.write.mode("append").partitionBy("msg_partition").parquet(self.path)
