"""Track the raw log's most frequent users and paths without keeping a count for every key."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    pmod,
)
from pyspark.sql.streaming import DataStreamWriter

from callgauge.operators.frames import get_valid_frames
from callgauge.schemas import API_TOPICS
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table
from callgauge.streaming.job import StreamJob

_SKETCHES_PER_KIND = 16

# A frequent-items sketch tracking k items has an error below 2.7 / k of all frames. Tracking 20
# times the maximum number of heavy hitters keeps the error under a seventh of the threshold.
_TRACKED_PER_HITTER = 20


@dataclass(kw_only=True)
class HeavyHitterJob(StreamJob):
    """Report every user and path that accounts for more than ``1 / one_in`` of valid frames.

    The state is a fixed number of frequent-items sketches, with items hash-partitioned across
    them. Counts are never underestimated, so no heavy hitter is missed.
    """

    topics: tuple[str, ...] = API_TOPICS
    one_in: int = 200

    reads = "api_frames"

    @cached_property
    def hitters(self) -> Table:
        schema = "kind string, item string, count_estimate bigint, frame_total bigint"
        return Table(self.spark, self.path("hitters"), schema)

    def arrivals(self, records: DataFrame) -> DataFrame:
        items = create_map(lit("user"), "user_id", lit("path"), "api_path")
        top_k_args = lit(self.one_in), lit(self.one_in * _TRACKED_PER_HITTER)
        return (
            get_valid_frames(records, self.topics)
            .select(explode(items).alias("kind", "item"))
            .groupBy(
                "kind", pmod(F.hash("item"), lit(_SKETCHES_PER_KIND)).alias("sketch")
            )
            .agg(
                call_function("approx_top_k", col("item"), *top_k_args).alias("top"),
                count("*").alias("frames"),
            )
        )

    def writer(self) -> DataStreamWriter:
        return super().writer().outputMode("complete")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits state when the batch is evaluated, so materialize it fully, exactly once.
        with cached(batch):
            if batch.count():
                self._publish(batch, batch_id)

    def result(self) -> DataFrame:
        return self.hitters.read()

    def _publish(self, sketches: DataFrame, batch_id: int) -> None:
        heavy_hitters = (
            sketches.withColumn(
                "frame_total", F.sum("frames").over(Window.partitionBy("kind"))
            )
            .select(
                "kind", "frame_total", inline("top").alias("item", "count_estimate")
            )
            .filter(col("count_estimate") * self.one_in > col("frame_total"))
        )
        self.hitters.replace(heavy_hitters, batch_id)


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and paths that account for more than 0.5% of the raw log's calls."""
    return HeavyHitterJob.replay(spark, data_dir).result()
