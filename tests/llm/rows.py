"""Helpers for building small DataFrames in the LLM tests. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Names that the operators use for output or intermediate columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "score",
    "size",
    "key",
    "row",
    "count",
    "node",
    "shape",
    "page",
    "place",
    "a.b",
)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in DOCUMENT_COLUMNS.items()
    )
    return spark.createDataFrame([(*row, None, None)[:4] for row in rows], schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add all `CLASHING_COLUMNS`, plus a map column, which Spark cannot hash or compare."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))})


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate `count` random words of three to eight letters."""
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]
