"""The snapshot topic, backed by either Kafka or a directory of Parquet files.

Both backends return rows of ``msg_offset, msg_time, msg_key, msg_value`` and accept rows of
``seq, msg_key, msg_value``.
"""

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.schemas import TOPIC_MESSAGES
from churnlake.sources.files import stream_parquet

_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each published message uses its ``seq`` as its offset."""

    location: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.location, TOPIC_MESSAGES, self.files_per_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_MESSAGES).parquet(self.location)

    def publish(self, messages_df: DataFrame) -> None:
        records_df = messages_df.withColumns(
            {"msg_offset": F.col("seq"), "msg_time": F.current_timestamp()}
        )
        records_df.select(*TOPIC_MESSAGES.names).write.parquet(
            self.location, mode="append"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath."""

    servers: str
    name: str
    messages_per_batch: int = 5_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        reader = spark.readStream.format("kafka").options(
            **options, maxOffsetsPerTrigger=self.messages_per_batch
        )
        return from_kafka_records(reader.load())

    def publish(self, messages_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": 3,
        }
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records_df.write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


def resolve_topic(address: str) -> Topic:
    """Return the topic for a ``kafka://host:port,host:port/name[?messages_per_batch=N]`` URL or a directory path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    limits = {name: int(value) for name, value in parse_qsl(url.query)}
    return KafkaTopic(url.netloc, url.path.lstrip("/"), **limits)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the topic message schema.

    Kafka offsets are per partition, so the partition ID is packed into the high bits. This makes offsets
    unique across the topic and preserves the order of each customer's messages, which share a partition.
    """
    return records_df.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
