"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "one",
    "İ K ß ÀB 日本語 😀",
    "nul\x00byte\x0bform\x0cfeed\xa0here",
]
# Names of the temporary columns that the operators and stages use internally.
INTERNAL_COLUMN_NAMES = "row key spans content found hit words identity count mix rest _route _suffix _seen1 _length".split()
_SYLLABLES = "ka lo mi ne su ta vi ro pé ßa zu ende ling".split()


def prose(seed: int, word_count: int) -> str:
    """Generate seeded random words with occasional sentence-ending periods."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def tokenize(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_internal_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of the ``INTERNAL_COLUMN_NAMES``, with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
