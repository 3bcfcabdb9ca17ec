"""Helpers for building small test corpora. All text generated here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "kept",
        "spans",
        "counts",
        "found",
        "stratum",
        "slack",
        "fingerprint",
    ),
    *("n_words", "ids", "start", "group", "matches", "score", "a.b"),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two\tWORDS\n",
    "ÉCOLE école  no\u00a0break \u2003 wide\u0085 line 🙂🙂 漢字 かな \x00nul",
    "it's  they'll\n\n 'quoted' <|endoftext|> 12 345 x\u0301 \u0301y ΟΔΟΣ ",
)


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    def make_word(word_id: int) -> str:
        return "".join("etaoinshrd"[int(digit)] for digit in str(word_id * 37 + 100))

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with up to three partitions and clashing columns."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    extra_columns = (lit(name).alias(name) for name in CLASHING_COLUMNS)
    return docs.select("*", lit(None).cast("string").alias("lang"), *extra_columns)


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering edge-case texts, a null ID, a duplicate ID and an exact duplicate."""
    duplicate_row = (first_id - 2, "a row that comes twice")
    same_id_rows = [
        (first_id - 1, "one text of this id"),
        (first_id - 1, "quite another"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, "a text without an id"),
        *same_id_rows,
        duplicate_row,
        duplicate_row,
    ]


def sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in rows.to_pylist()]
