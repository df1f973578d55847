"""Helpers for building small test corpora. All text is synthetic."""

import random
from contextlib import nullcontext

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.sources.tables import create_local_table
from tests.support import as_if_huge

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score size copies target words priority luck weight source_key row row_id row_hash tile root "
    "bucket digest high low count n_lines n_dropped n_tokens matches host key rank label payload "
    "content kept component_id norm slot _shard _key_hash _column_0"
).split() + ["a.dotted name"]

parametrize_sizes = pytest.mark.parametrize(
    "size", [lambda spark: nullcontext(), as_if_huge], ids=["small", "as_if_huge"]
)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with at most three partitions."""
    return create_local_table(
        spark, {"doc_id": "bigint", "text": "string"}, list(rows)
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    clashing_columns = {name: F.lit("mine") for name in CLASHING_NAMES}
    return df.withColumns(
        {**clashing_columns, "tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def assert_columns_preserved(result: DataFrame, *overwritten_columns: str) -> None:
    row = result.first().asDict()
    assert {
        row[name] for name in CLASHING_NAMES if name not in overwritten_columns
    } == {"mine"}
    assert "mine" not in [row[name] for name in overwritten_columns]
    assert len(set(result.columns)) == len(result.columns)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ba de ki lo mu né ra su ti vo".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    sentences = (random_words(rng, rng.randint(6, 14)) for _ in range(n_sentences))
    return " ".join(" ".join(words).capitalize() + "." for words in sentences)
