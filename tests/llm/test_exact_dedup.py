from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring

from callgauge.llm.exact_dedup import DedupStream, drop_exact_duplicates
from callgauge.llm.queries import exact_copy_groups
from tests.llm.corpora import (
    assert_matches_sql,
    make_documents_df,
    row_counts,
    with_clashing_columns,
)

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "anchor_id"]


def test_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(spark, exact_copy_groups, corpus_dir)


def test_recovers_state_after_restart_and_crash(spark, tmp_path):
    class CrashingDedupStream(DedupStream):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise RuntimeError("lost before the commit")

    stream_kwargs = {
        "spark": spark,
        "source": f"{tmp_path}/new docs",
        "folder": f"{tmp_path}/dedup",
    }
    make_documents_df(spark, [(5, "a b"), (6, "c")]).write.parquet(
        stream_kwargs["source"]
    )
    DedupStream(**stream_kwargs).catch_up()
    make_documents_df(spark, [(1, "ab"), (9, " a b "), (2, "d")]).write.parquet(
        stream_kwargs["source"], "append"
    )
    with pytest.raises(StreamingQueryException):
        CrashingDedupStream(**stream_kwargs).catch_up()
    assert row_counts(
        DedupStream(**stream_kwargs).catch_up().groups(), *DEDUP_COLUMNS
    ) == Counter(
        [(5, 9, 3, False, 5), (1, 9, 3, False, 5), (9, 9, 3, True, 5)]
        + [(6, 6, 1, True, 6), (2, 2, 1, True, 2)]
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, no_broadcast):
    texts = ["ab", "cd", "a b", "c d", None, " "]
    make_documents_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/d")
    stream = DedupStream(
        spark=spark,
        source=f"{tmp_path}/d",
        folder=f"{tmp_path}/dedup",
        files_per_batch=1,
        digest=lambda content: substring(content, 1, 0),
    )
    id_pairs = row_counts(stream.catch_up().groups(), "doc_id", "keep_id")
    assert id_pairs == Counter(enumerate([2, 3, 2, 3, 5, 5]))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    expected_rows = [
        (1, "same"),
        (1, "other"),
        (7, "no id"),
        (None, "alone"),
        (4, "\n"),
    ]
    rows = [
        *expected_rows,
        (1, "same"),
        (2, "same"),
        (None, "no id"),
        (None, "alone"),
        (3, None),
    ]
    deduped_df = drop_exact_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    expected_df = with_clashing_columns(make_documents_df(spark, expected_rows))
    assert deduped_df.columns == expected_df.columns and row_counts(
        deduped_df
    ) == row_counts(expected_df)
