"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "matches",
    "n_words",
    "ids",
    "spans",
    "kept",
    "rank",
    "size",
    "toxic",
    "a.b",
]

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "?!"),
    (904, "ÉCOLE İstanbul ΟΔΟΣ 東京 😀 é \x00  x"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (906, "one id with"),
    (906, "two texts"),
    (None, "a row without an id"),
    (None, None),
]


def create_corpus(
    spark: SparkSession, rows, add_conflicting_columns: bool = True
) -> DataFrame:
    """Create documents from ``(doc_id, text)`` pairs, optionally adding ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return (
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else docs
    )


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_stored_rows(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> list[tuple]:
    """Return the first two columns of a Parquet table as tuples."""
    return [
        tuple(row[:2])
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
    ]


def build_component_lookup(edges):
    """Return a function that maps an id to the smallest id in its connected component."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return find_root
