"""Partition-local batch scoring."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def score_in_batches(
    score_fn: Callable[[pa.RecordBatch], np.ndarray],
    columns: Sequence[str | Column],
    batch_size: int,
) -> Column:
    """Return a double column computed by ``score_fn`` on batches of ``columns``. Other columns stay in the JVM."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def score_rows(inputs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(inputs)
        scores = np.empty(len(batch))
        for start in range(0, len(batch), batch_size):
            scores[start : start + batch_size] = score_fn(
                batch.slice(start, batch_size)
            )
        return pa.array(scores)

    return F.arrow_udf(score_rows, "double")(F.struct(*columns))


def score_with_models(df: DataFrame, score_cols: Sequence[Column]) -> DataFrame:
    """Return one row per input row and model, with the model index ``model_no`` and its ``score``, in a single scan."""
    # Explode the array inline: with a named array column, Spark would infer a size filter and run every model twice.
    return df.select("*", F.posexplode(F.array(*score_cols)).alias("model_no", "score"))
