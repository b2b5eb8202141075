"""CLI for the text operators. Each command reads Parquet and writes to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from callgauge.llm.chat import format_conversations
from callgauge.llm.class_model import ClassModel, fit_class_model
from callgauge.llm.exact_dedup import drop_exact_duplicates
from callgauge.llm.language import LanguageModel, fit_languages
from callgauge.llm.line_dedup import remove_boilerplate
from callgauge.llm.minhash import MinHash
from callgauge.llm.near_dedup import drop_near_duplicates
from callgauge.llm.packing import HarmonicPacker, TextEncoder, pack_documents
from callgauge.llm.passage_dedup import drop_repeated_passages
from callgauge.llm.pieces import PieceModel, decode_ids, encode_texts
from callgauge.llm.search import top_inner_products
from callgauge.session import get_session

_OPTIONS = {
    "--input": {"required": True, "help": "Parquet file or folder"},
    "--output": {"required": True, "help": "folder to write to; it must not exist"},
    "--model": {"required": True, "help": "output of the matching fit command"},
    "--tokenizer": {"required": True, "help": "tokenizer file on this machine"},
    "--queries": {
        "required": True,
        "help": "Parquet with vec_id and an integer array vector",
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "token that ends each document",
    },
    "--site": {"default": "source", "help": "column that names a document's site"},
    "--min-sites": {
        "default": 5,
        "type": int,
        "help": "sites that make a line boilerplate",
    },
    "--shingle-words": {
        "default": MinHash.shingle_words,
        "type": int,
        "help": "words per shingle",
    },
    "--threshold": {
        "default": MinHash.threshold,
        "type": float,
        "help": "least similarity",
    },
    "--window": {
        "default": 20,
        "type": int,
        "help": "words of the shortest passage to cut",
    },
    "--capacity": {
        "default": HarmonicPacker.capacity,
        "type": int,
        "help": "tokens per sequence",
    },
    "--segment-turns": {
        "type": int,
        "help": "cut conversations into rows of this many turns",
    },
    "--top": {"default": 5, "type": int, "help": "results per query"},
}


def _fit_languages(rows: DataFrame, args: Namespace) -> None:
    """Fit a language identification model on the text and lang columns."""
    fit_languages(rows).save(rows.sparkSession, args.output)


def _identify_languages(rows: DataFrame, args: Namespace) -> DataFrame:
    """Identify the language of each document."""
    return LanguageModel.load(rows.sparkSession, args.model).predict(rows)


def _fit_classes(rows: DataFrame, args: Namespace) -> None:
    """Fit a class-based bigram model on the documents."""
    fit_class_model(rows).save(args.output)


def _score(rows: DataFrame, args: Namespace) -> DataFrame:
    """Compute the log probability and perplexity of each document."""
    return ClassModel.load(rows.sparkSession, args.model).score(rows)


def _drop_exact_duplicates(rows: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(rows)


def _drop_near_duplicates(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(rows, MinHash(args.shingle_words, args.threshold))


def _drop_boilerplate(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove boilerplate lines that appear on many sites."""
    return remove_boilerplate(rows, args.site, args.min_sites)


def _drop_passages(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence of each."""
    return drop_repeated_passages(rows, args.window)


def _format_chats(rows: DataFrame, args: Namespace) -> DataFrame:
    """Format rows of conv_id, turn, role and parts as training text."""
    return format_conversations(rows, segment_turns=args.segment_turns)


def _encode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Encode texts as SentencePiece token ids."""
    return encode_texts(rows, PieceModel.from_file(args.tokenizer))


def _decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Decode SentencePiece token ids into texts."""
    return decode_ids(rows, PieceModel.from_file(args.tokenizer))


def _pack(rows: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    encoder = TextEncoder.from_file(args.tokenizer, args.end_id)
    return pack_documents(rows, encoder, HarmonicPacker(args.capacity))


def _search(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find the vectors with the highest inner product for each query."""
    return top_inner_products(
        rows.sparkSession.read.parquet(args.queries), rows, args.top
    )


_COMMANDS = {
    "fit-languages": (_fit_languages,),
    "identify": (_identify_languages, "--model"),
    "fit-classes": (_fit_classes,),
    "score": (_score, "--model"),
    "drop-copies": (_drop_exact_duplicates,),
    "drop-near-copies": (_drop_near_duplicates, "--shingle-words", "--threshold"),
    "drop-boilerplate": (_drop_boilerplate, "--site", "--min-sites"),
    "drop-passages": (_drop_passages, "--window"),
    "format-chats": (_format_chats, "--segment-turns"),
    "encode": (_encode, "--tokenizer"),
    "decode": (_decode, "--tokenizer"),
    "pack": (_pack, "--tokenizer", "--end-id", "--capacity"),
    "search": (_search, "--queries", "--top"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="callgauge.llm", description="Prepare training text on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("--input", "--output", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    result = args.run(
        get_session(f"callgauge {args.command}").read.parquet(args.input), args
    )
    if result is not None:
        result.write.parquet(args.output)
