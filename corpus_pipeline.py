"""Corpus pipeline: filter raw documents for quality and toxicity, then deduplicate, decontaminate and tokenize them.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory with the labeled training documents and the benchmark. All stages but the last preserve the input columns.

Every stage processes texts without truncation, returns empty output for empty input, and accepts extra columns with
any name.
"""

from pyspark.sql import DataFrame, SparkSession

from buyodds.llm import jobs
from buyodds.llm.decontamination import Benchmark
from buyodds.llm.frames import read_corpus_table, materialise_parquet
from buyodds.llm.jaccard import JaccardJoin


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier, which scores each row on its text alone.

    Null or empty text is scored as one passage with no words. Duplicate rows get the same result, and rows scoring
    exactly at the threshold are kept. Long texts are not truncated; empty inputs and any extra columns pass through.
    """
    return jobs.train_quality_model(spark, sf_dir).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below their language's toxicity threshold, or the default one if the language is null.

    Null or empty text is scored as text with no words. Duplicate rows get the same result, and rows scoring exactly
    at the threshold are dropped. Long texts are not truncated; empty inputs and any extra columns pass through.
    """
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are always kept.

    Null or empty text never matches as a duplicate. Among rows sharing an ID, the one whose text sorts last is kept.
    Long texts are not truncated; empty inputs and any extra columns pass through.
    """
    return JaccardJoin().keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are always kept.

    Duplicate rows get the same result. Long texts are not truncated; empty inputs and any extra columns pass
    through.
    """
    return Benchmark(read_corpus_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token IDs and digests of the IDs and the decoded text.

    Null or empty text yields no tokens. Every input row produces an output row, including duplicates and null IDs.
    Long texts are not truncated, empty input gives empty output, and any extra columns are ignored.
    """
    return jobs.encode_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_parquet(stage(spark, docs, sf_dir))
    return docs
