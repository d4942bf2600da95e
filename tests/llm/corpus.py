"""Synthetic test documents and the edge cases that every operator must handle."""

import random
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from buyodds.runtime import create_small_dataframe

DOCS_SCHEMA = "doc_id long, text string"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "score",
    "size",
    "label",
    "threshold",
    "language",
    "component",
    "digest",
    "slot",
    "owner",
    "a",
    "we.ird `name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "!!! ??? ...",
    "nul\x00inside",
    "İstanbul ǅ ΟΔΟΣ straße e\u0301 \u00a0\u2003 wide\u3000gap \u0085next",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧",
)


def random_words(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random lowercase words."""
    rng = random.Random(seed)
    return [number_to_word(rng.randrange(vocabulary)) for _ in range(num_words)]


def number_to_word(number: int) -> str:
    """Map a number to a unique pronounceable word."""
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[i % 5] for i, digit in enumerate(str(number))
    )


def random_sentences(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random text with twelve words per sentence."""
    words = random_words(num_words, seed, vocabulary)
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def run_as_stream(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], tmp_dir: Path
) -> DataFrame:
    """Apply ``transform`` to ``df`` in a streaming query and return the output."""
    spark, (source, sink, checkpoint_dir) = df.sparkSession, (
        str(tmp_dir / name) for name in ("source", "sink", "state")
    )
    df.write.parquet(source)
    writer = transform(
        spark.readStream.schema(df.schema).parquet(source)
    ).writeStream.trigger(availableNow=True)
    writer.start(sink, checkpointLocation=checkpoint_dir).awaitTermination()
    return spark.read.parquet(sink)


def make_documents_df(
    spark: SparkSession, rows, schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns named like the operators' internal ones."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.selectExpr("*", *["'extra'"] * len(CONFLICTING_COLUMN_NAMES)).toDF(
        *df.columns, *CONFLICTING_COLUMN_NAMES
    )
