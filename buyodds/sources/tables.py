"""Read input tables by name from a data directory and validate their schemas."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from buyodds.runtime import run_concurrently, get_parallelism
from buyodds.sources import storage
from buyodds.sources.schemas import (
    REQUIRED_COLUMNS,
    get_attribute_columns,
    enforce_schema,
)
from buyodds.sources.text_files import read_delivery_folder, read_tsv

# Tables that can also be read from TSV files, mapped to their non-nullable key column.
_TSV_KEYS = {
    "train_agg": "usrid",
    "test_agg": "usrid",
    "train_flg": "usrid",
    "train_log": "seq",
    "test_log": "seq",
}
_SPLIT_BYTES = 128 << 20


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``<name>.parquet`` or ``<name>.csv`` exists in ``data_dir``."""
    return any(
        storage.exists(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "csv")
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``<name>.parquet`` (a file or directory), falling back to the table's text format.

    The five model inputs can be read from tab-separated ``<name>.csv`` files, and ``delivery_lines`` from the raw
    files at ``deliveries/<delivery>/<file>.csv``. User tables must contain the given ``attributes``; if omitted,
    all numeric columns are treated as attributes.
    """
    required = REQUIRED_COLUMNS[name]
    has_attributes = name in ("train_agg", "test_agg")
    infer_attributes = has_attributes and attributes is None
    if has_attributes and not infer_attributes:
        required = required | dict.fromkeys(attributes, "double")
    parquet_path = f"{data_dir}/{name}.parquet"
    tsv_path = f"{data_dir}/{name}.csv"
    deliveries_dir = f"{data_dir}/deliveries"
    if storage.exists(spark, parquet_path):
        df = spark.read.parquet(storage.literal_glob(parquet_path))
    elif name in _TSV_KEYS and storage.exists(spark, tsv_path):
        df = read_tsv(
            spark,
            tsv_path,
            required,
            _TSV_KEYS[name],
            "double" if infer_attributes else "string",
        )
    elif name == "delivery_lines" and storage.exists(spark, deliveries_dir):
        df = read_delivery_folder(spark, deliveries_dir)
    else:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return enforce_schema(
        df,
        required
        | dict.fromkeys(
            get_attribute_columns(df) if infer_attributes else (), "double"
        ),
        name,
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    attributes: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Read multiple tables, listing their files concurrently."""
    return run_concurrently(
        spark,
        *(partial(read_table, spark, data_dir, name, attributes) for name in names),
    )


def count_parquet_rows(df: DataFrame) -> int:
    """Count the rows in a DataFrame's Parquet input files from their footers, without reading or computing columns."""
    files = [storage.literal_glob(unquote(path)) for path in df.inputFiles()]
    return (
        df.sparkSession.read.schema(df.schema).parquet(*files).count() if files else 0
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream of existing and newly arriving files.

    By default, a backlog is processed in micro-batches sized to give each task slot one full input split.
    """
    max_batch_bytes = max_batch_bytes or get_parallelism(spark) * _SPLIT_BYTES
    escaped_dir = storage.literal_glob(data_dir)
    schema = spark.read.parquet(f"{escaped_dir}/{name}.parquet").schema
    # A glob pattern can match a single file, whereas a plain path must be a directory.
    pattern = f"{escaped_dir}/{{{name}.parquet}}"
    # Raise maxFileAge: by default, Spark skips files moved in with a modification time over a week old.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    stream_df = reader.parquet(pattern)
    return enforce_schema(stream_df, REQUIRED_COLUMNS[name], name)
