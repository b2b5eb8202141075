"""Small synthetic test corpora and simple reference implementations for verifying results."""

import random
import re
from collections import Counter, namedtuple
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from callgauge.llm.queries import load_sql_definition
from tests.compare import assert_same_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
Doc = namedtuple("Doc", "doc_id text lang source n_chars", defaults=[None, None, None])

SYLLABLES = {
    "en": "th ing er wh an ou st ly".split(),
    "de": "sch ung ü ei ch pf keit ä".split(),
    "ru": "ст но то на ен ов ни ра".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "two words",
    " Two\twords\n",
    "two words",
    "É é İ ß ﬁ é ́",
    "\U0001f600 \U0001d518\U0001d52b 日本語のテキスト",
    "12 345 -- !?",
    "nul\x00inside \x1c \x85   ﻿",
    "ha " * 90,
    "a b c " * 40,
    "x" * 30_000,
]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """
    doc row score count locator _metadata n_words runs carried lines kept c0 valid_text site a.b
""".split()


def generate_words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return words


def build_edge_case_corpus() -> list[Doc]:
    """Build a corpus with exact and near duplicates, shared lines and passages, and edge cases.

    Document IDs are unique.
    """
    rng = random.Random(1)
    passage, samples = generate_words(rng, 60), []
    for index in range(150):
        lang = rng.choice(list(SYLLABLES))
        lines = [
            " ".join(generate_words(rng, rng.randint(5, 60), lang))
            for _ in range(rng.randint(1, 5))
        ]
        lines += [" ".join(passage[index % 7 :])] * (index % 10 == 0)
        lines += [f" footer {index % 12} "] * (index % 3 == 0) + [
            f"note {index % 40}",
            "",
        ]
        samples.append(("\n".join(lines), lang))
    for text, lang in samples[:25]:
        samples += [(text, lang), (text.replace(" ", "  ", 2), None)]
        samples += [
            (" ".join(apply_random_edits(rng, split_words(text), n)), lang)
            for n in (1, 2, 4)
        ]
    samples += [
        (" ".join(generate_words(rng, 30_000)), "en"),
        *((text, None) for text in EDGE_CASE_TEXTS * 2),
    ]
    ids = rng.sample(range(-50, 5000), len(samples))
    sources = [None, "", *"abcdefg"]
    return [
        Doc(doc_id, text, lang, rng.choice(sources), text and len(text) or None)
        for doc_id, (text, lang) in zip(ids, samples)
    ]


def make_documents_df(spark, rows):
    """Create a documents DataFrame from tuples; only the ID and text are required."""
    return spark.createDataFrame([Doc(*row) for row in rows], DOCUMENT_SCHEMA).coalesce(
        2
    )


def with_clashing_columns(rows):
    return rows.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def row_counts(rows, *columns) -> Counter:
    return Counter(map(tuple, rows.select(*columns or "*").collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def shingle_set(text: str | None, width: int) -> set:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(docs, width: int, percent: int) -> dict[int, int]:
    shingles = {doc[0]: shingle_set(doc[1], width) for doc in docs}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if c == high else c for doc_id, c in components.items()
            }
    return components


def brute_force_span_dedup(docs, window: int) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id, text, *_ in sorted(docs, key=lambda doc: doc[0]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return remaining_words


def assert_matches_sql(spark, query, data_dir: str, table: str = "documents") -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet/*.parquet").create_view(table)
        expected = pa.table(conn.sql(load_sql_definition(query.__name__)))
    assert_same_rows(query(spark, data_dir), expected)
