"""Document schema and word delimiters shared by the text operators.

A document table has an integer ``doc_id`` column and a ``text`` column. Both may contain nulls and
duplicates. Operators read only the columns they specify, so other columns may have any name. Texts
are never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Word delimiters: space, and tab through carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_NULL_ID_SORT_KEY = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def id_sort_key() -> Column:
    """Return a sort key that orders documents by ``doc_id``, nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SORT_KEY))


def document_key() -> Column:
    """Return ``doc``, a non-null composite key that sorts by id.

    Rows with the same id and text are the same document. Different texts that share an id are
    distinct documents, ordered by text hash.
    """
    text_hash = xxhash64(text_or_empty())
    return struct(id_sort_key().alias("id"), text_hash.alias("version")).alias("doc")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty().alias("text"))
