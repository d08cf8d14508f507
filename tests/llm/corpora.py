"""Synthetic test corpora, including edge-case rows."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count digest score toxic words seed place fingerprint root start length ids bytes spans head"
    " learns block keep_id kept item_id payload header size parts section is_whole a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(words: int, seed: int) -> str:
    """Generate a text of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ru te an és öl sch na po vi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def split_ascii_words(text: str) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "Two  WORDS"),
    (6, "Two\t\x0b\x0c\nWORDS"),
    (7, "É  é 語　 😀 \0 \x1c it's 3.5, <|endoftext|> é\n\n  end. "),
    (8, generate_text(120, 1)),
    (8, generate_text(120, 1)),
    (9, "an earlier text"),
    (9, "the greater text"),
    (9, None),
    (10, generate_text(120, 1)),
    (-(2**40), generate_text(60, 2)),
    (2**40, generate_text(30_000, 3)),
    (None, "no id"),
]


def get_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID, in ascending order, to its max text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = create_dataframe(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("x")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
