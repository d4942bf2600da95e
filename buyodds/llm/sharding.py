"""Balanced, stable assignment of rows to shards using a lookup table populated from per-shard permutations.

Implements consistent hashing from Eisenbud et al., "Maglev" (NSDI 2016). Rows are processed with SQL functions only.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.literals import typed_array, text
from buyodds.llm.frames import column
from buyodds.sources.storage import literal_glob

# The lookup table is broadcast, so cap its size regardless of data volume.
MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table with a prime number of slots, where slot ``s`` maps to ``shards[owners[s]]``."""

    shards: tuple[str, ...]
    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: Iterable[str], slots: int = 65_537) -> "ShardTable":
        """Populate the table round-robin in shard name order, assigning each shard its most preferred free slot.

        Slot counts differ by at most one between shards. Preferences depend only on the shard name, so adding or
        removing shards remaps few slots. For this to hold, keep ``slots`` constant and at least 100 per shard.
        """
        names = tuple(sorted(set(shards)))
        if not 2 <= slots <= MAX_SLOTS or any(
            slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
        ):
            raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
        if not 1 <= len(names) <= slots:
            raise ValueError(f"There must be between 1 and {slots} shards")
        owners = [None] * slots
        round_robin = cycle(
            [(owner, preferences(name, slots)) for owner, name in enumerate(names)]
        )
        for owner, preferred_slots in islice(round_robin, slots):
            owners[next(slot for slot in preferred_slots if owners[slot] is None)] = (
                owner
            )
        return cls(names, tuple(owners))

    def place(self, rows: DataFrame, key_col: str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns using one hash and a broadcast join, without a shuffle.

        The slot is the first 60 bits of the MD5 of the key cast to string, modulo the table size, so external systems
        can locate a row. Equal keys map to the same shard, so choose a key with low skew. Rows with a null key are
        hashed on all columns. Existing ``slot`` and ``shard`` columns are replaced; empty input produces empty output.
        """
        key = F.coalesce(column(rows, key_col).cast("string"), F.to_json(F.struct("*")))
        slot = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long") % len(
            self.owners
        )
        with_slot = rows.withColumn("slot", slot.cast("int")).drop("shard")
        lookup_df = self._as_rows(rows.sparkSession)
        shard_name = F.expr(typed_array(map(text, self.shards), "string"))[
            lookup_df["owner"]
        ]
        joined_df = with_slot.join(
            F.broadcast(lookup_df), with_slot["slot"] == lookup_df["slot"], "left"
        )
        return joined_df.select(with_slot["*"], shard_name.alias("shard"))

    def write(self, rows: DataFrame, path: str, key_col: str = "doc_id") -> DataFrame:
        """Assign shards, write the rows as Parquet partitioned by shard, and read the result back.

        Adaptive query execution splits large shards across multiple tasks and files according to their size.
        """
        sharded_df = self.place(rows, key_col)
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
        return rows.sparkSession.read.schema(sharded_df.schema).parquet(
            literal_glob(path)
        )

    def _as_rows(self, spark: SparkSession) -> DataFrame:
        owners = F.split(F.lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "owner")
        )


def preferences(shard: str, slots: int) -> Iterator[int]:
    """Yield all slots in the shard's preference order. ``slots`` is prime, so any stride visits each exactly once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))
