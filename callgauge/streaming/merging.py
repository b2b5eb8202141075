"""Jobs that merge each micro-batch into stored tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from callgauge.functions.clock import MINUTE, period_index
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table, collect_partition_values
from callgauge.streaming.job import StreamJob


@dataclass(kw_only=True)
class IncrementalMergeJob(StreamJob):
    """A job that uses its output tables as state, so it can accept arbitrarily late records.

    Tables are partitioned by time slice, and a micro-batch updates only the partitions its rows
    fall in. ``slice_length`` must not change after the first run.
    """

    slice_length: timedelta = 5 * MINUTE

    usual_interval = MINUTE

    def sliced_table(self, name: str, schema: str, *partition_by: str) -> Table:
        schema = f"{schema}, time_slice bigint"
        columns = ["time_slice", *partition_by]
        return Table(self.spark, self.path(name), schema, columns, gather=True)

    def sliced(self, df: DataFrame, time_column: str) -> DataFrame:
        return df.withColumn("time_slice", period_index(time_column, self.slice_length))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        time_column: str,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Merge ``df`` into the partitions of ``table`` that its ``time_column`` values fall in."""
        with cached(self.sliced(df, time_column)) as changes:
            affected_slices = collect_partition_values(changes, "time_slice")
            table.merge(
                changes,
                lambda unioned: self.sliced(combine(unioned), time_column),
                batch_id,
                time_slice=affected_slices,
            )
