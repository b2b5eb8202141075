"""Tail the enriched log and output each raw record without validating it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from callgauge.functions.text import decode_utf8
from callgauge.schemas import RECORD_LINE_FORMAT
from callgauge.sources.console import print_lines
from callgauge.sources.table import Table
from callgauge.streaming.job import StreamJob


def format_record_line() -> Column:
    """Format a record's key and value as text, rendering a missing key or value as ``null``."""
    return format_string(
        RECORD_LINE_FORMAT, decode_utf8(col("msg_key")), decode_utf8(col("msg_value"))
    )


@dataclass(kw_only=True)
class TailJob(StreamJob):
    """Write one human-readable line per record to a directory or to the console."""

    console: bool = False

    reads = "enriched_messages"

    @cached_property
    def lines(self) -> Table:
        schema = "msg_partition int, msg_offset bigint, line string"
        return Table(self.spark, self.path("lines"), schema)

    def arrivals(self, records: DataFrame) -> DataFrame:
        return records.select(
            "msg_partition", "msg_offset", format_record_line().alias("line")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.console:
            print_lines(batch, "line")
        else:
            self.lines.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()


def job_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one human-readable line for each record in the enriched log."""
    return TailJob.replay(spark, data_dir).result()
