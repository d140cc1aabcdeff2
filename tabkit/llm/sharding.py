"""Placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until the table is full,
so each holds an equal number of slots, and removing a shard moves few rows
besides its own. A row's key hashes to a slot; the table is broadcast, so
placing a row takes one lookup and no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime; bounds the broadcast table
MAX_TABLE_SIZE = 4_000_000


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that owns each slot. ``size`` must be a prime, at least the shard count."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if not len(shards) <= size <= MAX_TABLE_SIZE or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"size must be a prime between the number of shards and {MAX_TABLE_SIZE}")
    slots, steps = [], []
    for name in shards:
        digest = hashlib.md5(name.encode()).digest()
        slots.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:], "big") % (size - 1) + 1)
    owner, free = [-1] * size, size
    while free:
        for shard, step in enumerate(steps):
            slot = slots[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % size
            owner[slot], slots[shard] = shard, (slot + step) % size
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot int, shard string)."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def assign_shards(df: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE,
                  shard_column: str = "shard") -> DataFrame:
    """``df`` with the shard of each row in ``shard_column``.

    Equal keys share a shard. Rows with a null key are spread by their other
    string and number columns. An existing ``shard_column`` is replaced; an
    empty input gives an empty result.
    """
    spread = [F.col(f"`{name}`") for name, kind in df.dtypes
              if kind in ("string", "int", "bigint", "double") and name not in (key, shard_column)]
    slot: Column = F.xxhash64(F.col(f"`{key}`"))
    if spread:
        slot = F.when(F.col(f"`{key}`").isNull(), F.xxhash64(*spread)).otherwise(slot)
    table = lookup_table(df.sparkSession, shards, size).select(
        F.col("slot").alias("_table_slot"), F.col("shard").alias("_table_shard"))
    placed = df.drop(shard_column).withColumn("_row_slot", F.pmod(slot, F.lit(size)).cast("int"))
    return (placed.join(F.broadcast(table), F.col("_row_slot") == F.col("_table_slot"), "left")
            .drop("_row_slot", "_table_slot").withColumnRenamed("_table_shard", shard_column))
