"""Base classes that define the streaming job lifecycle: start, catch up and finish."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from callgauge.functions.clock import SECOND, format_interval
from callgauge.session import default_settings, is_local
from callgauge.sources.datasets import TABLE_SCHEMAS, table_path
from callgauge.sources.files import Location
from callgauge.sources.lanes import LaneLog, LaneReader
from callgauge.sources.logs import FileLog, KafkaLog
from callgauge.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

Log = FileLog | KafkaLog | LaneLog

_POLL_SECONDS = 30

# Settings that determine a job's state and tables, and so must not change between runs.
_IMMUTABLE_SETTINGS = """
    rule slide period gap within slice_length one_in roles keep_unknown topics pause lateness
    allowed_lateness with_names frame_clock buckets offsets_per_range
""".split()

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoids a read before every write, but progress reports omit the total number of state rows.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(kw_only=True)
class Job(ABC):
    """Streaming queries that read ``source``, write under ``output`` and share ``checkpoint``."""

    spark: SparkSession
    source: Log
    output: str
    checkpoint: str

    # Name of the dataset table whose schema the source uses.
    reads: ClassVar[str]

    # Default trigger interval between micro-batches.
    usual_interval: ClassVar[timedelta] = 5 * SECOND

    @abstractmethod
    def stages(self) -> Iterator["StreamJob"]:
        """Yield the job's stages in order; a stage may read the output of earlier ones."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, every: timedelta | None = None) -> list[StreamingQuery]:
        """Start and return the streaming queries, which run until stopped."""
        stages = self._open_stages()
        for stage in stages:
            stage.check_can_follow()
        interval = format_interval(every or self.usual_interval)
        return [stage.launch(processingTime=interval) for stage in stages]

    def follow(self, every: timedelta | None = None) -> None:
        """Run the queries and block, logging progress. If one fails, the others are stopped."""
        _await_queries(self.start(every))

    def catch_up(self) -> Self:
        """Process all available data and stop. Open windows carry over to the next run."""
        for stage in self._open_stages():
            _await_queries([stage.launch(availableNow=True)])
        return self

    def finish(self) -> Self:
        """Process the remaining data of a source that has ended and flush all pending state."""
        self._check_checkpoint()
        for stage in self.stages():
            if not stage.has_ended:
                _await_queries([stage.launch(availableNow=True)])
            stage.close()
        return self

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str, **options) -> Self:
        """Run the job over the full log in ``data_dir``, writing to a scratch directory."""
        scratch_dir = new_scratch_path(spark, cls.__name__)
        return cls(
            spark=spark,
            source=FileLog(table_path(data_dir, cls.reads)),
            output=f"{scratch_dir}/output",
            checkpoint=f"{scratch_dir}/checkpoint",
            **options,
        ).finish()

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def _open_stages(self) -> list["StreamJob"]:
        self._check_checkpoint()
        stages = list(self.stages())
        if any(stage.has_ended for stage in stages):
            raise ValueError(
                f"the job at {self.checkpoint} is finished; use a new checkpoint"
            )
        return stages

    def _check_checkpoint(self) -> None:
        """Refuse to add to output that was written under another checkpoint or other rules."""
        settings = {
            name: repr(getattr(self, name))
            for name in _IMMUTABLE_SETTINGS
            if hasattr(self, name)
        }
        checkpoint_dir = Location(self.spark, self.checkpoint)
        settings_file = checkpoint_dir / "settings.json"
        if not settings_file.exists():
            if Location(self.spark, self.output).glob("[^_]*"):
                raise ValueError(
                    f"{self.output} was not written under {self.checkpoint}"
                )
            temp_file = checkpoint_dir.draft()
            temp_file.write_text(json.dumps(settings))
            temp_file.publish_as(settings_file)
        elif (saved := json.loads(settings_file.read_text())) != settings:
            raise ValueError(
                f"the job at {self.checkpoint} must keep its settings {saved}"
            )


class StreamJob(Job):
    """A job consisting of a single streaming query."""

    # Whether to run a micro-batch on every trigger, even without new data.
    runs_when_idle: ClassVar[bool] = False

    @abstractmethod
    def arrivals(self, records: DataFrame) -> DataFrame:
        """Transform source records into the input for ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The last batch is replayed after a crash."""

    def stages(self) -> Iterator["StreamJob"]:
        yield self

    @property
    def has_ended(self) -> bool:
        return False

    def check_can_follow(self) -> None:
        """Raise if the job would never produce output on an unbounded source."""

    def close(self) -> None:
        """Flush any output buffered until the end of the input."""

    def writer(self) -> DataStreamWriter:
        if isinstance(self.source, LaneLog):
            reader = LaneReader(self.spark, self.source, f"{self.checkpoint}/versions")

            def process_lane_batch(_: DataFrame, batch_id: int) -> None:
                if (versions := reader.claim(batch_id)) or self.runs_when_idle:
                    self.process(self.arrivals(reader.messages(versions)), batch_id)

            return self._ticks().writeStream.foreachBatch(process_lane_batch)
        records = self.source.stream(self.spark, TABLE_SCHEMAS[self.reads])
        if self.runs_when_idle:
            empty_stream = self._ticks().filter("value < 0").select()
            records = records.unionByName(empty_stream, allowMissingColumns=True)
        return self.arrivals(records).writeStream.foreachBatch(self.process)

    def launch(self, **trigger) -> StreamingQuery:
        settings = dict(_STREAM_SETTINGS)
        if is_local(self.spark):
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        name = f"{type(self).__name__} {self.checkpoint}"
        writer = self.writer().trigger(**trigger).queryName(name)
        with default_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.checkpoint}/stream")

    def _ticks(self) -> DataFrame:
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return rate_reader.load(rowsPerBatch=1, numPartitions=1)


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, logging each micro-batch once."""
    last_logged_batch = dict.fromkeys(queries, -1)
    try:
        while last_logged_batch:
            for query in list(last_logged_batch):
                terminated = query.awaitTermination(_POLL_SECONDS)
                for progress in query.recentProgress:
                    if (
                        progress.numInputRows
                        and progress.batchId > last_logged_batch[query]
                    ):
                        last_logged_batch[query] = progress.batchId
                        _log_progress(progress)
                if terminated:
                    del last_logged_batch[query]
    finally:
        for query in queries:
            query.stop()


def _log_progress(progress: StreamingQueryProgress) -> None:
    metrics = progress.batchId, progress.numInputRows, progress.batchDuration
    log.info("%s: batch %d read %d rows in %d ms", progress.name, *metrics)
