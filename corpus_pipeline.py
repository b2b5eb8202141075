"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Every stage except the last preserves its input
columns, regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from callgauge.llm.exact_dedup import drop_exact_duplicates
from callgauge.llm.language import drop_unidentified, fit_languages
from callgauge.llm.near_dedup import drop_near_duplicates
from callgauge.llm.packing import pack_documents
from callgauge.llm.passage_dedup import drop_repeated_passages
from callgauge.llm.queries import read_documents, load_text_encoder
from callgauge.sources.files import Location
from callgauge.sources.scratch import new_scratch_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label and drop texts it cannot identify.

    Null texts and texts without letters are dropped. A missing or wrong label does not cause a row
    to be dropped, and if there are no labels, every text containing a letter is kept. Duplicate
    rows are kept or dropped together.
    """
    return drop_unidentified(docs, fit_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest ID.

    Null text is treated as empty, null IDs sort last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of documents linked by 80% five-word shingle overlap.

    Texts without words match nothing, null IDs sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each passage of 20 or more words, and update ``n_chars``.

    Rows that lose all their words are dropped. Null and short texts are unchanged, null IDs sort
    last, and duplicate rows are treated identically.
    """
    return drop_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and return segments of packed 4096-token sequences."""
    return pack_documents(docs, load_text_encoder())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to ``work_dir/<name>``.

    Each output is staged and published only when complete, so an interrupted run resumes after
    its last completed stage if given the same ``work_dir`` and documents. By default, outputs are
    written to a new directory in shared scratch space.
    """
    output_root = Location(spark, work_dir or new_scratch_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = output_root / name
        if not output_dir.exists():
            staging_dir = output_root.draft()
            stage(spark, docs, sf_dir).write.parquet(staging_dir.uri)
            staging_dir.publish_as(output_dir)
        docs = spark.read.parquet(output_dir.uri)
    return docs
