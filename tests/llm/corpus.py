"""Small test corpora. All texts, hosts and labels are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealtrail.sources.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

LONG_TEXT = " ".join(f"long{index}" for index in range(120_000))

# Covers nulls in each column, blank and very long text, special characters, duplicate rows and IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\n\x0b\x0c\r", None),
    (9004, LONG_TEXT, "odd"),
    (9005, "Straße\u00a0É \U0001f600 \x00 \x1c 漢字", None),
    (9006, "a row that is there twice over", "odd"),
    (9006, "a row that is there twice over", "odd"),
    (9006, "another text under that same id", "odd"),
    (None, "a text without any id at all", "odd"),
    (None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def make_document_rows(
    texts: Iterable[str | None], source: str = "site"
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, and one that requires quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "row", "a.b c")})


def prose(rng: random.Random, length: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
