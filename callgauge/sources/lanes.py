"""The enrichment output table, partitioned by lane.

All four lanes are written in one atomic commit, so a frame cannot end up in two of them even if
the user store changes between a crash and the restart.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callgauge.operators.enrichment import ENRICHED
from callgauge.schemas import FRAME_LOG_SCHEMA, MESSAGE_LOG_SCHEMA
from callgauge.sources.table import Table, VersionLog

_LANE_RECORD_SCHEMA = f"""
    {FRAME_LOG_SCHEMA}, frame_partition int, user_id string, http_method string, api_path string,
    reason string, lane string
"""


def open_lanes(spark: SparkSession, path: str) -> Table:
    """Open the lanes table at ``path``. A retry may write to it while enrichment is appending."""
    return Table(spark, path, _LANE_RECORD_SCHEMA, partition_by=["lane"], shared=True)


@dataclass(frozen=True)
class LaneLog:
    """The enriched lane at ``path``, exposed as a message log for downstream jobs."""

    path: str


class LaneReader:
    """Reads a :class:`LaneLog` incrementally by version number to avoid directory listings."""

    def __init__(self, spark: SparkSession, log: LaneLog, checkpoint: str):
        self._lanes = open_lanes(spark, log.path)
        self._taken = VersionLog(spark, checkpoint)

    def claim(self, batch_id: int) -> range:
        """Checkpoint and return a micro-batch's new versions. A replay gets the same range."""
        last_claim = self._taken.note
        if last_claim.get("batch_id") == batch_id:
            return range(last_claim["start"], last_claim["stop"])
        self._lanes.refresh()
        versions = range(last_claim.get("stop", 1), self._lanes.version + 1)
        if versions:
            self._taken.publish(
                {"batch_id": batch_id, "start": versions.start, "stop": versions.stop}
            )
        return versions

    def messages(self, versions: range) -> DataFrame:
        return self._lanes.read(versions, lane=[ENRICHED]).to(
            StructType.fromDDL(MESSAGE_LOG_SCHEMA)
        )
