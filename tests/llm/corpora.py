"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "block",
        "count",
        "document",
        "key",
        "kept",
        "kinds",
        "line",
        "matches",
        "n_removed",
        "n_tokens",
        "n_words",
    ),
    *("node", "pool", "rest", "row", "Score", "shard", "size", "tokens", "with.dot"),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate words with skewed frequencies and varying lengths, some with non-ASCII characters."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        ("é" if word_id % 7 == 0 else "w") * (1 + word_id % 19 // 6 * 4) + str(word_id)
        for word_id in word_ids
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    rng = random.Random(99)
    duplicate_text = " ".join(generate_words(rng, 60))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n "),
        (9004, "x"),
        (9005, "no\xa0break space \x00 nul \x1f 😀 İß"),
        (9006, " ".join(generate_words(rng, long_doc_words, 10**6))),
        (9007, "y" * 50_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, " ".join(generate_words(rng, 50))),
        (9009, " ".join(generate_words(rng, 50))),
        (None, " ".join(generate_words(rng, 50))),
        (None, None),
        (-5, " ".join(generate_words(rng, 50))),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as deterministically sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
