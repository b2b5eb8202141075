"""Remove boilerplate: lines that appear on many different sites.

Lines are flagged by distinct site count, not total occurrences. A HyperLogLog sketch per line hash
estimates that count in constant space, and sketches are merged map-side before the shuffle. Lines
with an estimate too close to the threshold are counted exactly. Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode_outer,
    sequence,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from callgauge.llm.corpus import ASCII_WHITESPACE, document_key
from callgauge.operators.lookup import Lookup, broadcast_if_small
from callgauge.sources.scratch import Materializer, materialize, workspace

# Skip the exact count when an estimate is this many standard errors away from the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites.

    Returns ``doc_id, text, n_lines, n_removed`` for each row. Lines are split on ``\\n`` and
    trimmed for comparison. Every occurrence of a boilerplate line is removed, including the first;
    blank lines and all other lines are unchanged. Rows with a null site are cleaned but do not
    contribute to site counts. A null text stays null and has zero lines. Duplicate rows do not
    increase site counts and are all returned, as are rows with a null id.
    """
    site = col(site) if isinstance(site, str) else site
    lines = split("text", "\n").alias("lines")
    with workspace(docs.sparkSession, "lines") as store:
        doc_lines = docs.select(document_key(), _site_hash(site).alias("site"), lines)
        occurrences = store(_hash_lines(doc_lines))
        boilerplate = _find_boilerplate_hashes(
            occurrences, min_sites, sketch_bits, store
        )
        removals = (
            Lookup(boilerplate, "line_hash")
            .attach(occurrences, "left_semi")
            .groupBy("doc")
            .agg(collect_set("line_no").alias("removed"))
        )
        removals = materialize(removals, "boilerplate")

    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    retained_lines = transform(retained_indices, lambda index: col("lines")[index])
    return (
        docs.select(document_key(), "doc_id", lines)
        .join(broadcast_if_small(removals), "doc", "left")
        .select(
            "doc_id",
            array_join(coalesce(retained_lines, "lines"), "\n").alias("text"),
            zeroifnull(array_size("lines")).cast("bigint").alias("n_lines"),
            zeroifnull(array_size("removed")).cast("bigint").alias("n_removed"),
        )
    )


def _site_hash(site: Column) -> Column:
    # Hash first because HLL sketches ignore the empty string, which is a valid site name.
    return when(site.isNotNull(), xxhash64(site))


def _hash_lines(docs: DataFrame) -> DataFrame:
    trimmed_line = btrim("line", lit(ASCII_WHITESPACE))
    return (
        docs.select("doc", "site", posexplode_outer("lines").alias("line_no", "line"))
        .filter(trimmed_line != "")
        .select("doc", "site", "line_no", unhex(md5(trimmed_line)).alias("line_hash"))
    )


def _find_boilerplate_hashes(
    occurrences: DataFrame, min_sites: int, sketch_bits: int, store: Materializer
) -> DataFrame:
    """Return the ``line_hash`` of each line that appears on at least ``min_sites`` sites."""
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    line_sites = occurrences.filter(col("site").isNotNull()).select("line_hash", "site")
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    estimates = line_sites.groupBy("line_hash").agg(approx_site_count)
    estimates = store(estimates.filter(col("sites") >= min_sites - margin))

    is_confident = col("sites") >= min_sites + margin
    confirmed = (
        Lookup(estimates.filter(~is_confident).select("line_hash"), "line_hash")
        .attach(line_sites, "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return store(estimates.filter(is_confident).union(confirmed).select("line_hash"))
