"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.llm.expressions import TERM_PATTERN, WORD_PATTERN

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = [
    *(
        "version",
        "count",
        "seed",
        "block",
        "bucket",
        "digest",
        "kinds",
        "lines",
        "size",
        "spans",
    ),
    *("start", "term", "weight", "grade", "with.dot", "with space"),
]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add every column in ``CLASHING_COLUMNS`` with the sentinel value ``mine``."""
    return docs.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def random_text(rng: random.Random, n_words: int, vocabulary: int = 50_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, ascii_lower(text))


def later_windows(sequences: dict[int, list], window_size: int) -> dict[int, list[int]]:
    """Find the start offsets of previously seen windows in each sequence by brute force."""
    seen = set()
    duplicate_starts = {doc_id: [] for doc_id in sequences}
    for doc_id, items in sorted(sequences.items()):
        for start in range(len(items) - window_size + 1):
            window = tuple(items[start : start + window_size])
            if window in seen:
                duplicate_starts[doc_id].append(start)
            seen.add(window)
    return duplicate_starts
