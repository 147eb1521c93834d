"""Synthetic test documents and pure-Python reference helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree\n",
    "one two three",
    "Éa éa   non breaking \U0001f600 \x00 nul \x1c \x85 end",
    "tied line\n\ntied line\n \ntied line",
    "x" * 200_000,
    "ab cd " * 40_000,
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    doc col key count kept version component language size copies spans sketch label host digest payload a.b
""".split()


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_words(
    seed: object, num_words: int, syllables: str = "an er in on re th st ou ble ing"
) -> list[str]:
    """Generate words from random syllables, about 10% of which end in a full stop."""
    rng = random.Random(str(seed))
    parts = syllables.split()
    return [
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    ]


def replace_random_words(
    original: list[str], seed: object, num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced by new ones."""
    edit_positions = set(
        random.Random(str(seed)).sample(range(len(original)), num_edits)
    )
    return [
        f"new{seed}-{i}" if i in edit_positions else word
        for i, word in enumerate(original)
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Build a three-partition DataFrame of documents with any extra string columns and the ``COLLIDING_COLUMNS``."""
    texts = list(texts)
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            **columns,
        }
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})
    )


def make_pairs_with_shared_passage(
    spark: SparkSession, seeds: Iterable[int], own: int, others_own: range
) -> tuple[DataFrame, set]:
    """For each seed, build a near-duplicate pair and 3000 other documents that all share a 100-shingle passage.

    Each document in a pair adds ``own`` unique shingles; the others add a count taken from ``others_own``.
    Return the documents and the ids of the pairs.
    """
    suffix_lengths, texts = [
        own,
        *(others_own[doc % len(others_own)] for doc in range(1, 3001)),
        own,
    ], []
    for seed in seeds:
        passage = [f"p{seed}-{i}" for i in range(104)]
        texts += [
            " ".join(passage + [f"d{seed}-{doc}-{i}" for i in range(length)])
            for doc, length in enumerate(suffix_lengths)
        ]
    return documents(spark, texts), {
        (start, start + len(suffix_lengths) - 1)
        for start in range(0, len(texts), len(suffix_lengths))
    }


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
