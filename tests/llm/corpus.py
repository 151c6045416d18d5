"""Small test corpora. All text, including the low-quality and toxic examples, is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tenura.functions.rows import create_local_df

SYLLABLES = ["an", "er", "th", "on", "re", "in", "ed", "st", "ou", "é"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "  A    b  \n\n c ",
    "nul\0byte",
    "霧 \U0001f3dd İß",
    "it's 42%!",
]
# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "label",
    "row",
    "count",
    "shard",
    "slot",
    "run",
    "piece",
    "length",
    "offset",
    "kept",
]
CONFLICTING_COLUMNS += [
    "digest",
    "sketch",
    "probability",
    "tokens",
    "level_0",
    "draw",
    "document",
    "record",
    "vector",
    "size",
]


def generate_text(rng, num_words):
    """Generate text from random synthetic words, with punctuation and line breaks."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def replace_random_words(rng, text, probability):
    """Replace each word with a random token with the given probability."""
    return " ".join(
        f"w{rng.random()}" if rng.random() < probability else word
        for word in text.split()
    )


def make_edge_case_rows(seed=0):
    """Build (id, text) rows covering nulls, blanks, very long texts, duplicate texts and duplicate rows."""
    rng = random.Random(seed)
    duplicate_text = generate_text(rng, 40)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 60_000),
                "y" * 50_000,
                duplicate_text,
                duplicate_text,
            ],
            9000,
        )
    )
    return [*rows, rows[-1], (None, duplicate_text), (None, None)]


def make_documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from the rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))


def with_conflicting_columns(df):
    """Add any of CONFLICTING_COLUMNS that the DataFrame does not already have."""
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def run_corpus_sql(corpus_dir, query):
    """Run a DuckDB query against the corpus tables in a directory."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "embeddings", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))
