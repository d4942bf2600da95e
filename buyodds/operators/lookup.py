"""Broadcast and salted joins between a large, possibly skewed table and a lookup table that is usually small."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64
_NUM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if its estimated size is small, and a salted join otherwise."""

    table: DataFrame
    is_small: bool

    @classmethod
    def measure(
        cls, lookup_df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
    ) -> "Lookup":
        """Estimate the table's size in bytes and compare it with ``limit``. Checkpoint expensive inputs first."""
        [(size_bytes,)] = lookup_df.selectExpr(
            f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES})"
        ).collect()
        return cls(lookup_df, (size_bytes or 0) <= limit)

    def part(self, condition: str, *columns: str) -> "Lookup":
        """Filter and project the lookup table without re-estimating its size."""
        return Lookup(self.table.filter(condition).selectExpr(*columns), self.is_small)

    def join(self, df: DataFrame, join_keys: Sequence[str], how: str) -> DataFrame:
        """Join ``df`` (left side) to the lookup table. Shuffle joins are salted to spread each key over many tasks."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(join_keys), how)
        salted_df = df.selectExpr(
            "*",
            f"int(pmod(xxhash64(spark_partition_id(), *), {_NUM_SALT_BUCKETS})) AS _salt",
        )
        replicated_df = self.table.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS _salt"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, "_salt"], how
        ).drop("_salt")
