"""Record logs backed by Kafka topics or by Parquet files with the same columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from callgauge.sources.files import Location

# Maps the column names of Spark's Kafka connector to those used in this library.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "msg_value",
}

# High-volume Kafka partitions are split across tasks to stay within this limit.
_RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class FileLog:
    """A Parquet file, directory or glob, read oldest first, ``batch_limit`` files per trigger."""

    path: str
    batch_limit: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        if Location(spark, self.path).is_file():
            # The file stream source accepts a single file only as a glob pattern.
            directory, separator, filename = self.path.rpartition("/")
            return reader.parquet(f"{directory}{separator}{{{filename}}}")
        return reader.parquet(self.path)


@dataclass(frozen=True)
class KafkaLog:
    """Kafka topics, read ``batch_limit`` records per trigger. Requires spark-sql-kafka."""

    servers: str
    topics: tuple[str, ...]
    batch_limit: int | None = None
    starting_offsets: str = "earliest"

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return options

    def write_options(self) -> dict[str, str]:
        if len(self.topics) != 1:
            raise ValueError("messages are published to exactly one topic")
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topics[0]}

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        records = spark.readStream.format("kafka").options(**self.read_options()).load()
        return from_kafka(records, schema)

    def publish(self, messages: DataFrame) -> None:
        """Write a batch of message values to Kafka, without keys."""
        values = messages.select(col("msg_value").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()


def from_kafka(records: DataFrame, schema: str) -> DataFrame:
    """Rename the Kafka connector's columns and select those in the log ``schema``."""
    return records.withColumnsRenamed(KAFKA_COLUMNS).select(
        *StructType.fromDDL(schema).names
    )
