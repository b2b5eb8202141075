import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from callgauge.schemas import FRAME_LOG_SCHEMA
from callgauge.session import default_settings
from callgauge.sources.files import Location
from callgauge.sources.logs import KafkaLog, from_kafka
from callgauge.sources.scratch import materialize, workspace
from callgauge.sources.table import ConcurrentWriteError, Table
from tests import builders as make


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path), "part int, n int", ["part"], **options
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"VALUES {', '.join(map(str, pairs))} AS t(part, n)"
    )


def test_replace_overwrites_only_selected_partitions(open_table, rows):
    table = open_table()
    assert table.read().isEmpty()
    table.append(rows((1, 10), (2, 20), (3, 30), (11, 40)))
    snapshot_df = table.read()
    table.replace(rows((1, 11)), part=[1, 2])
    assert make.collect_sorted_rows(open_table().read()) == [(1, 11), (3, 30), (11, 40)]
    assert table.superseded == ["version=1/part=1", "version=1/part=2"]
    assert snapshot_df.count() == 4


def test_replayed_batch_is_written_once(open_table, rows):
    open_table().append(rows((1, 10)), batch_id=4)
    open_table().append(rows((1, 10)), batch_id=4)
    assert make.collect_sorted_rows(open_table().read()) == [(1, 10)]
    with pytest.raises(ValueError, match="another checkpoint"):
        open_table().append(rows((1, 10)), batch_id=0)


def test_failed_write_leaves_table_unchanged(open_table, rows):
    open_table().append(rows((1, 10)))
    failing_df = (
        rows((1, 1), (2, 0)).repartition(2).withColumn("n", (1 / col("n")).cast("int"))
    )
    with pytest.raises(PySparkException):
        open_table().replace(failing_df)
    assert make.collect_sorted_rows(open_table().read()) == [(1, 10)]


def test_shared_table_preserves_rows_from_concurrent_writers(open_table, rows):
    open_table().append(rows((1, 10)))
    appender, replacer, conflicting_writer = (open_table(shared=True) for _ in range(3))
    appender.append(rows((1, 20)))
    replacer.replace(rows((1, 11)), part=[1])
    assert make.collect_sorted_rows(open_table().read()) == [(1, 11), (1, 20)]
    with pytest.raises(ConcurrentWriteError):
        conflicting_writer.replace(rows((1, 12)), part=[1])


def test_staged_write_is_not_published_after_losing_commit_race(
    spark, tmp_path, monkeypatch
):
    root = Location(spark, str(tmp_path))
    staging, target = root.draft(), root / "taken"
    (staging / "mine").write_text("a")
    (target / "theirs").write_text("b")
    monkeypatch.setattr(target, "exists", lambda: False)
    assert not staging.publish_as(target)
    assert target.glob("*") == ["theirs"]


def test_materialize_writes_under_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(3), "test")
    with workspace(spark, "test") as materialize_temp:
        [file] = materialize_temp(external_df.coalesce(1)).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists() and external_df.count() == 3


def test_opening_table_reads_one_metadata_file_after_2000_batches(
    open_table, rows, tmp_path, monkeypatch
):
    for version in range(1, 2001):
        (tmp_path / f"version={version}").mkdir()
        metadata = {"batch_id": version - 1, "live": {"part=1": [1, version]}}
        (tmp_path / f"version={version}/_change.json").write_text(json.dumps(metadata))
    call_counts = Counter()
    for name in ("exists", "read_text"):

        def count_calls(location, name=name, method=getattr(Location, name)):
            call_counts[name] += 1
            return method(location)

        monkeypatch.setattr(Location, name, count_calls)
    table = open_table()
    table.append(rows((1, 10)), batch_id=2000)
    assert make.collect_sorted_rows(table.last_written()) == [(1, 10)]
    assert table.note["live"] == {"part=1": [1, 2001]}
    assert call_counts["read_text"] == 1 and call_counts["exists"] < 50


def test_kafka_options():
    log = KafkaLog("broker:9092", ("api-v1", "api-v2"), batch_limit=1000)
    assert log.read_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "api-v1,api-v2",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "1000",
    }
    assert KafkaLog("broker:9092", ("out",)).write_options()["topic"] == "out"
    with pytest.raises(ValueError, match="one topic"):
        log.write_options()


def test_from_kafka_maps_records_to_log_schema(spark):
    kafka_schema = """
        key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int
    """
    kafka_df = spark.createDataFrame(
        [(None, b"x", "api-v1", 0, 7, make.at(1), 0)], kafka_schema
    )
    assert make.collect_sorted_rows(from_kafka(kafka_df, FRAME_LOG_SCHEMA)) == [
        make.frame(7, 1, b"x")
    ]


def test_rebalanced_write_splits_large_partition_across_tasks(spark, open_table):
    table = open_table(gather=True)
    skewed_df = spark.range(40_000, numPartitions=4).selectExpr(
        "int(id % 5000 > 0) part", "int(id) n"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        table.append(skewed_df)
    assert table.read().count() == 40_000
    assert len(table.read(part=[1]).inputFiles()) > 1
