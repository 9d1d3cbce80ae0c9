"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kitchenwatch.runtime import create_small_df

SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gol",
    "ka",
    "lum",
    "mo",
    "ner",
    "pi",
    "ros",
    "su",
    "tav",
    "wex",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34",
    "İstanbul ǅ ẞ 🍜 東京\xa0\0z",
    "y" * 300_000,
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "row_key",
    "name",
    "size",
    "count",
    "score",
    "label",
    "kept",
    "term",
    "value",
    "pattern",
    "slice",
    "group",
    "set",
    "cut",
    "passages",
    "code",
    "place",
    "first",
    "ends",
)


def words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    tokens = words(rng, num_words, syllables)
    sentences = (
        " ".join(tokens[start : start + 9]) for start in range(0, num_words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ID, text and ``extra_schema``, plus columns that clash with internal ones."""
    return with_conflicting_columns(
        create_small_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    )


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
