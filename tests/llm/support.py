"""Helpers for building small test corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.llm.frames import create_local_df

# Column names that the operators use internally, in both plain and aliased form.
CONFLICTING_COLUMNS = (
    "node",
    "block",
    "key",
    "group",
    "file",
    "_key",
    "_group",
    "_record",
    "__node",
    "a.b",
    "column_0",
)


class RandomTextGenerator(random.Random):
    """Generate random text from a synthetic vocabulary."""

    def words(self, count: int, vocabulary: int = 5000) -> list[str]:
        return [f"w{self.randrange(vocabulary)}" for _ in range(count)]

    def text(self, count: int, vocabulary: int = 5000) -> str:
        return " ".join(self.words(count, vocabulary))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text after up to ``num_edits`` random word replacements, insertions or deletions."""
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + self.randrange(2)] = self.words(self.randrange(2))
        return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
