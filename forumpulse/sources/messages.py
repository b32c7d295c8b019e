"""Log messages from a Kafka topic, or from an archive of a topic in the same layout.

Both give the message-queue schema (key, value, topic, partition, offset, timestamp,
timestampType); the jobs read only ``value`` and ``timestamp``. An archive is a
Parquet folder of messages, as topic backups and replays are usually kept; it can be
read in batch or as a stream of new files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumpulse.functions.logline import decode_message_value

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)


@dataclass(frozen=True)
class TopicSettings:
    """Where the log topic lives. The topic name is trimmed of outer white space.

    ``min_partitions`` splits the topic's partitions into more Spark tasks, so the
    regex parse uses every core even when the topic has few partitions.
    """

    brokers: str
    topic: str
    group_id: str = "log"
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    extra_options: dict[str, str] = field(default_factory=dict, repr=False)

    @property
    def topic_name(self) -> str:
        return self.topic.strip()


def kafka_messages(spark: SparkSession, settings: TopicSettings, streaming: bool = True) -> DataFrame:
    """Subscribe to the log topic (consumer group ``settings.group_id``).

    Needs Spark's Kafka connector on the class path.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", settings.brokers)
        .option("subscribe", settings.topic_name)
        .option("kafka.group.id", settings.group_id)
        .option("startingOffsets", settings.starting_offsets)
    )
    if streaming and settings.max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(settings.max_offsets_per_trigger))
    if settings.min_partitions:
        reader = reader.option("minPartitions", str(settings.min_partitions))
    for key, value in settings.extra_options.items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_COLUMNS)


def archived_messages(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of ``topic`` (trimmed; all topics when None) from a Parquet archive of the topic."""
    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.read.schema(MESSAGE_SCHEMA)
    messages = reader.parquet(path)
    if topic is not None:
        messages = messages.where(F.col("topic") == topic.strip())
    return messages


def message_log_lines(messages: DataFrame) -> DataFrame:
    """One line per message: (partition, offset, arrival, line).

    The value is decoded as UTF-8 with every CR and LF removed, so a message holding
    two lines becomes one line; NULL values give NULL lines. Keys are dropped.
    """
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        decode_message_value(F.col("value")).alias("line"),
    )
