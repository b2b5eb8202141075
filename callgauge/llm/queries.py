"""Queries that run the text operators with production settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    size,
    transform,
    trim,
)

from callgauge.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_parts,
)
from callgauge.llm.class_model import fit_class_model
from callgauge.llm.corpus import text_or_empty
from callgauge.llm.exact_dedup import DedupStream, sha256
from callgauge.llm.language import fit_languages
from callgauge.llm.line_dedup import remove_boilerplate
from callgauge.llm.minhash import MinHash
from callgauge.llm.near_dedup import find_near_duplicates
from callgauge.llm.packing import TextEncoder, pack_documents
from callgauge.llm.passage_dedup import remove_repeated_passages
from callgauge.llm.pieces import PieceModel, encode_texts
from callgauge.llm.search import quantize, top_inner_products
from callgauge.sources.datasets import table_path
from callgauge.sources.scratch import new_scratch_path


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model trained on 6/7 of the corpus."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=7)
    scores_df = fit_class_model(docs_df.filter(~is_held_out)).score(docs_df)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    return remove_boilerplate(read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    components_df = find_near_duplicates(
        read_documents(spark, data_dir), MinHash(3, threshold=0.85)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def compute_chat_digests(messages_df: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as conversations, then parse and hash the output.

    The digests of the parsed turns and of the text selected by the loss mask reveal any data loss.
    """
    turns_df = messages_df.select(
        "conv_id", "turn", "role", text_parts(col("text")).alias("parts")
    )
    text, newline = col("text"), lit("\n")
    parsed_df = format_conversations(turns_df).withColumns(
        {"turns": parse_turns(text), "loss": extract_loss_text(text, col("loss_spans"))}
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha256(col("loss")).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "attachment_tokens",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir), load_text_encoder(tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 3/4 of the corpus."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=4)
    predictions_df = fit_languages(docs_df.filter(~is_held_out)).predict(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained among its exact duplicates, ignoring whitespace."""
    stream = DedupStream(
        spark=spark,
        source=table_path(data_dir, "documents"),
        folder=new_scratch_path(spark, "exact-dedup"),
        schema=read_documents(spark, data_dir).select("doc_id", "text").schema.toDDL(),
    )
    digest = col("digest").alias("text_sha256")
    return (
        stream.catch_up()
        .groups()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    model = PieceModel.from_file(_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    encoded_df = encode_texts(read_documents(spark, data_dir), model)
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("bigint"))


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a digest of each remaining text."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), window=20)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha256(normalized_text).alias("kept_sha256")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_text_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the sequence-packing tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return TextEncoder.from_file(path, end_id=2, by_word=True)


def load_sql_definition(name: str) -> str:
    """Load the independent DuckDB SQL reference implementation of the query ``name``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents as held out by hashing the id. Null ids give false."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
