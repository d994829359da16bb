"""Deals rows out to shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its own, and the
shards take turns claiming their next free slot.  All shards so get almost equally many
slots, and when a shard joins or leaves, most slots keep their owner.  A row's place is its
key's hash modulo the table size; the table is small and broadcast, so no row is moved.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prime, and much larger than the number of shards, which keeps their shares equal.
TABLE_SIZE = 65_537


def claim_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Number of the shard that owns each slot.  ``size`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards need distinct names, and at least one and at most as many as slots")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    following = [int.from_bytes(d[:8], "big") % size for d in digests]
    steps = [int.from_bytes(d[8:], "big") % (size - 1) + 1 for d in digests]
    owners = [-1] * size
    free = size
    while free:
        for shard, step in enumerate(steps):
            slot = following[shard]
            while owners[slot] >= 0:
                slot = (slot + step) % size
            owners[slot] = shard
            following[shard] = (slot + step) % size
            free -= 1
            if not free:
                break
    return owners


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as ``(slot, shard)`` with ``size`` rows."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, size)))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "shard")).select("slot", F.col("shard").cast("int").alias("shard"))


def assign_shards(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the column ``shard``, the number of the shard that each belongs to.

    Rows with equal keys share a shard.  Rows without a key are placed by all their
    columns, since one shard would otherwise get them all.  Columns of ``rows`` that are
    named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    whole_row = F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in kept])
    number = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(whole_row)
    placed = rows.select(*[f"`{c}`" for c in kept], F.pmod(number, F.lit(size)).cast("int").alias("slot"))
    # The lookup table has ``size`` rows of two numbers, whatever the input.
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, size)), "slot").drop("slot")
