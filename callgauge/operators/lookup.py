"""Skew-resistant many-to-one joins using broadcasting or hot key salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

BROADCAST_BYTES_KEY = "spark.callgauge.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_HASH_ENTRY = 48
_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_FRACTION = 0.02


class Lookup:
    """A lookup table with at most one row per key, sized once and reusable across joins.

    A table within ``spark.callgauge.broadcastBytes`` is broadcast to avoid shuffling the input.
    A larger one is joined in a single shuffle, salting keys that make up at least 0.1% of a sample
    of the input: their lookup rows are replicated, and input rows are salted by partition id.
    Pass ``is_small`` to skip the size check if the table is already known to fit.
    """

    def __init__(self, table: DataFrame, *keys: str, is_small: bool = False):
        self.table = table
        self.keys = list(keys)
        self.fits_broadcast = is_small or fits_broadcast(table)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is left, inner, left_semi or left_anti."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        schema = self.table.schema
        key_hash = xxhash64(*(col(key).cast(schema[key].dataType) for key in self.keys))
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = when(
            key_hash.isin(_find_hot_keys(df, key_hash)), num_partitions
        ).otherwise(1)
        salted_table = self.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
        return salted_df.join(salted_table, [*self.keys, "_salt"], how).drop("_salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` is within the size limit; otherwise it will be shuffled."""
    return broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(table: DataFrame) -> bool:
    """Check the rows' uncompressed size against the broadcast limit; file sizes can mislead."""
    max_bytes = table.sparkSession.conf.get(
        BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
    )
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_HASH_ENTRY
    return (table.select(F.sum(row_bytes)).first()[0] or 0) <= int(max_bytes)


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[int]:
    counts = (
        df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("value"))
        .count()
    )
    total = counts.select(F.sum("count")).scalar()
    return [
        row.value
        for row in counts.filter(col("count") * _MAX_HOT_KEYS >= total).collect()
    ]
