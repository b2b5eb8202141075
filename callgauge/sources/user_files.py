"""Read user CSV files as numbered lines, because loading them depends on row order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    make_valid_utf8,
    monotonically_increasing_id,
)

from callgauge.sources.scratch import materialize


def read_user_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files, directories or globs as ``file_id, line_no, line_text, file_path`` rows.

    Files are numbered from 1 in path order. Large files are read in parallel splits; only one
    summary row per split is needed to number the lines.
    """
    lines = spark.read.text(list(paths)).select(
        make_valid_utf8("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row_id"),
    )
    lines = materialize(lines, "file-lines")
    split_key = ["file_path", "file_block_start"]
    running_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    splits = (
        lines.groupBy(split_key)
        .agg(count("*").alias("size"), F.max("row_id").alias("last_row_id"))
        .withColumn("shift", running_count - col("last_row_id"))
        .withColumn(
            "file_id", dense_rank().over(Window.orderBy("file_path")).cast("bigint")
        )
    )
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return lines.join(splits, split_key).select(
        "file_id", line_no, "line_text", "file_path"
    )
