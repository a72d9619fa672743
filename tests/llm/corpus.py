"""Small synthetic text corpora and related test helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "  Two  spaces, a tab\tand\r\n\r\n  an indent.  ",
    "it's they'll I'd 'quoted' 3.14,15 a.b,c end.,..",
    "no\u00a0break\u00a0 wide\u3000 \u2003 thin\u2009\n\u0085 next\u2028 line",
    "Ünïcödé ÉÉ İstanbul ß 日本語のテキスト 👩\u200d👩\u200d👧 🦀🦀",
    "a <|endoftext|> b<|endoftext|>. <s> </s> <unk>",
    "▁ marks▁ ▁▁of▁  pieces ▁",
    "nul\x00byte \x1c\x1f \x7f \ufeff \ufffd",
    "x" * 5000,
    "long " + "y" * 64 + " " + "y" * 65 + " " + "y" * 64 + "z",
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdeéfghij"
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), generate_random_words(rng, num_edits)
    ):
        edited_words[index] = word
    return edited_words
