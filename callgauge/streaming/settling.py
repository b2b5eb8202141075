"""Jobs that write each window's result once, when it is final, without losing any records.

Spark's built-in watermark silently drops late rows, lets one bad timestamp close every window,
and keeps all open windows in the state store. Here each micro-batch is instead reduced to a table
of pending partial aggregates, and a batch pass finalizes the windows that the job's own watermark
(the ``cut``) has passed.
"""

import logging
from abc import abstractmethod
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from callgauge.functions.clock import (
    MINUTE,
    to_micros,
    period_index,
    current_time_micros,
)
from callgauge.operators.parsing import filter_valid, filter_rejected
from callgauge.sources.datasets import TABLE_SCHEMAS
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table, VersionLog
from callgauge.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Sentinel watermarks before and after all valid timestamps, in epoch microseconds.
_DAWN, _END_OF_TIME = -(2**62), 2**62

_FINAL_BATCH_ID = 2**62
_INITIAL_STATE = {"batch_id": -1, "previous_cut": _DAWN, "cut": _DAWN, "leaders": {}}


@dataclass(kw_only=True)
class WindowFinalizingJob(StreamJob):
    """A job that finalizes windows at end of input or, with a ``lateness``, by watermark.

    By default nothing is final before :meth:`finish`, so results do not depend on record order.
    With a lateness, the watermark trails the event time that ``witnesses`` distinct users have
    reached. Timestamps ahead of the job's clock do not advance it, but their records are still
    processed. Records older than the watermark are excluded from the result and stored in full in
    :attr:`late`.
    """

    lateness: timedelta | None = None
    witnesses: int = 1

    # The event-time column of :meth:`arrivals` that assigns records to windows.
    time_column: ClassVar[str]

    # The output schema of :meth:`summarize`, excluding ``closes_at``.
    part_schema: ClassVar[str]

    # Whether :meth:`time_reached` ignores ``leaders`` and each record falls in a single window one
    # step long. Such a job aggregates a batch in one pass and detects late records from the
    # partial aggregates.
    single_pass: ClassVar[bool] = False

    @property
    @abstractmethod
    def step(self) -> timedelta:
        """The watermark granularity: the watermark is always a multiple of this interval."""

    @abstractmethod
    def summarize(self, records: DataFrame) -> DataFrame:
        """Reduce a micro-batch to partial aggregates, each with its window's ``closes_at`` time."""

    @abstractmethod
    def settle(self, partials: DataFrame, cut: Column, batch_id: int) -> None:
        """Write the final results of newly closed windows from all their partial aggregates."""

    def trusted_time(self) -> Column:
        """Return the per-record timestamp used to advance the watermark."""
        return col(self.time_column)

    def is_empty(self, batch: DataFrame) -> bool:
        """Return whether the micro-batch has no input records."""
        return batch.isEmpty()

    @cached_property
    def late(self) -> Table:
        return Table(self.spark, self.path("late"), TABLE_SCHEMAS[self.reads])

    @cached_property
    def quarantine(self) -> Table:
        """The records that :meth:`arrivals` rejected with a ``reason``, if it emits that column."""
        schema = f"{TABLE_SCHEMAS[self.reads]}, reason string"
        return Table(self.spark, self.path("quarantine"), schema)

    @property
    def has_ended(self) -> bool:
        return self._state["cut"] == _END_OF_TIME

    def check_can_follow(self) -> None:
        if self.lateness is None:
            raise ValueError(
                "choose a lateness, or no window will close before the input ends"
            )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_read_once = (
            self.lateness is None or self.single_pass
        ) and "reason" not in batch.columns
        with nullcontext() if is_read_once else cached(batch):
            if self.runs_when_idle and self.is_empty(batch):
                self._pass_time(batch_id)
            else:
                self._take_in(batch, batch_id)
        if self._state["batch_id"] == batch_id:
            self._settle_closed_windows()

    def close(self) -> None:
        if not self.has_ended:
            self._record_cut(_END_OF_TIME, {}, _FINAL_BATCH_ID)
        if not self._state.get("closed"):
            self._settle_closed_windows()
            self._progress.publish({**self._state, "closed": True})

    @property
    def cuts(self) -> tuple[int, int]:
        """The watermark before and after the current micro-batch, in epoch microseconds."""
        return self._state["previous_cut"], self._state["cut"]

    def on_time(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Write records older than the previous watermark to :attr:`late` and return the rest."""
        is_late = unix_micros(self.time_column) < self.cuts[0]
        if count := records.filter(is_late).count():
            self.late.append(records.filter(is_late), batch_id)
            log.warning(
                "%d records came after the allowed lateness: %s",
                count,
                self.late.root.uri,
            )
        return records.filter(~is_late)

    def time_reached(self, leaders: dict[str, int]) -> int:
        """Return the source's event-time progress from the most recent users' latest timestamps."""
        return min(leaders.values()) if len(leaders) == self.witnesses else _DAWN

    @cached_property
    def _progress(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.checkpoint}/cuts")

    @property
    def _state(self) -> dict:
        return self._progress.note or _INITIAL_STATE

    @cached_property
    def _pending(self) -> Table:
        schema = f"{self.part_schema}, closes_at timestamp, time_slice bigint"
        path = f"{self.checkpoint}/pending"
        has_slices = self.lateness is not None
        return Table(self.spark, path, schema, ["time_slice"], gather=has_slices)

    @property
    def _slice_length(self) -> timedelta:
        # Without a lateness all windows are finalized together, so time partitioning is not needed.
        return (
            timedelta(microseconds=_END_OF_TIME)
            if self.lateness is None
            else 5 * MINUTE
        )

    def _slices_up_to(self, last: int) -> list[str]:
        return [
            index
            for index in self._pending.partitions("time_slice")
            if int(index) <= last
        ]

    def _take_in(self, records: DataFrame, batch_id: int) -> None:
        if "reason" in records.columns:
            self.quarantine.append(filter_rejected(records), batch_id)
            records = filter_valid(records)
        if self.lateness is not None:
            # Persist the watermark before any result, so that a replayed batch uses the same one.
            if self._state["batch_id"] != batch_id:
                leaders = {} if self.single_pass else self._leaders(records)
                self._record_cut(self._cut_for(leaders), leaders, batch_id)
            if not self.single_pass:
                records = self.on_time(records, batch_id)
        self._hold(self.summarize(records), batch_id)
        if self.single_pass and self._has_late_parts():
            self.on_time(records, batch_id)

    def _has_late_parts(self) -> bool:
        """Return whether the last batch added partial aggregates to already finalized windows.

        No later pass processes those aggregates.
        """
        cut = self.cuts[0]
        latest_version = self._pending.version
        slices = self._slices_up_to(cut // to_micros(self._slice_length))
        partials = self._pending.read(
            range(latest_version, latest_version + 1), time_slice=slices
        )
        return (
            bool(slices)
            and not partials.filter(unix_micros("closes_at") <= cut).isEmpty()
        )

    def _pass_time(self, batch_id: int) -> None:
        """Advance the watermark, if possible, for an empty batch.

        No partial aggregates are written, since the batch may have records when it is replayed.
        """
        leaders = self._state["leaders"]
        if (
            self._state["batch_id"] != batch_id
            and (cut := self._cut_for(leaders)) > self.cuts[1]
        ):
            self._record_cut(cut, leaders, batch_id)

    def _leaders(self, records: DataFrame) -> dict[str, int]:
        batch_leaders = (
            records.select("user_id", unix_micros(self.trusted_time()).alias("reached"))
            .filter(col("reached") <= current_time_micros())
            .groupBy("user_id")
            .agg(F.max("reached").alias("reached"))
            .sort(desc("reached"))
            .take(self.witnesses)
        )
        leaders = {}
        previous_leaders = self._state["leaders"].items()
        for user_id, event_time in sorted(
            [*batch_leaders, *previous_leaders], key=lambda x: -x[1]
        ):
            if len(leaders) < self.witnesses:
                leaders.setdefault(user_id, event_time)
        return leaders

    def _cut_for(self, leaders: dict[str, int]) -> int:
        threshold = self.time_reached(leaders) - to_micros(self.lateness)
        return max(threshold - threshold % to_micros(self.step), self.cuts[1])

    def _record_cut(self, cut: int, leaders: dict[str, int], batch_id: int) -> None:
        cuts = {"previous_cut": self.cuts[1], "cut": cut}
        self._progress.publish({"batch_id": batch_id, **cuts, "leaders": leaders})

    def _hold(self, partials: DataFrame, batch_id: int) -> None:
        finalized_slices = self._slices_up_to(
            self.cuts[0] // to_micros(self._slice_length) - 1
        )
        sliced = partials.withColumn(
            "time_slice", period_index("closes_at", self._slice_length)
        )
        self._pending.replace(sliced, batch_id, time_slice=finalized_slices)

    def _settle_closed_windows(self) -> None:
        previous_cut, cut = self.cuts
        if cut > previous_cut:
            due_slices = self._slices_up_to(cut // to_micros(self._slice_length))
            partials = self._pending.read(time_slice=due_slices)
            partials = partials.filter(
                unix_micros("closes_at").between(previous_cut + 1, cut)
            )
            cut_time = timestamp_micros(lit(cut))
            self.settle(
                partials.drop("closes_at", "time_slice"),
                cut_time,
                self._state["batch_id"],
            )
