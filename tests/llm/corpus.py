"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "two\nWORDS",
    "café CAFÉ İstanbul \U0001f600 x \x00 \x1c   end",
    "...!!! --- ???",
]

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row node key text_key row_key group size copies rate lines removed kept score n_words "
    "_word _bits _key_hash a.b"
).split()


def prose(seed: int, n_words: int, n_distinct: int = 100_000) -> str:
    """Generate random words. With the default vocabulary size, different texts barely overlap."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions from (doc_id, text[, source]) tuples."""
    rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from the texts, with sequential document IDs starting at 0."""
    return table(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def in_order(df: DataFrame) -> list:
    """Collect the rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
