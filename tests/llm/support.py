"""Synthetic test corpora and helpers for loading them."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendwright.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE ",
    "Grüße, naïve ÉCOLE 😀 東京",
    "no break space \x00 nul\x1c\x85",
    "tab\tand\r\nline\x0b\x0cfeed",
    "tab and line feed",
    "x" * 70_000,
]
# Names that collide with the operators' internal columns or need quoting in SQL.
CONFLICTING_COLUMN_NAMES = (
    "salt key hash digest first word bloom_hash bloom_bits partner_key finding spans size cell kept score rejected "
    "has_letter other_columns lost_spans mix_cell mix_size row length_before Group a.b"
).split()

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SYLLABLES = {
    "aa": "the an er on ing re st ou ed ly".split(),
    "bb": "sch ein ung keit ü ver ge lich tz ä".split(),
    "cc": "ко на при ст ов ли же то ре ны".split(),
}


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate synthetic text averaging about eight words per sentence."""
    words = (
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.12) for word in words).rstrip(".") + "."
    )


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        smaller, larger = sorted((find_root(src), find_root(dst)))
        parent[larger] = smaller
    return {node: find_root(node) for node in parent}
