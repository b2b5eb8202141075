"""Read tables from a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from callgauge import schemas

TABLE_SCHEMAS = {
    "api_frames": schemas.FRAME_LOG_SCHEMA,
    "enriched_messages": schemas.MESSAGE_LOG_SCHEMA,
    "user_store": schemas.STORE_DUMP_SCHEMA,
    "user_file_lines": schemas.FILE_LINES_SCHEMA,
    "call_history": schemas.CALL_HISTORY_SCHEMA,
    "recent_calls": schemas.CALL_HISTORY_SCHEMA,
    "abuse_reviews": schemas.ABUSE_REVIEWS_SCHEMA,
    "day_reviews": schemas.DAY_REVIEWS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
