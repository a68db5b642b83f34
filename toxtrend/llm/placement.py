"""Placing documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table.  The shards
take turns, each claiming the first free slot of its order, until the table is full.  A key's
slot is its hash modulo the table size, so placing a row is one lookup in a broadcast table.
The slots are shared out evenly, and adding or removing a shard moves few keys beyond its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slots in the table: a prime well above 100 times the number of shards keeps shares within 1%.
TABLE_SIZE = 65_537


def _order(name: str, size: int) -> tuple[int, int]:
    """Start and step of a shard's order of preference, from two hashes of its name."""
    def fnv(text: str) -> int:
        h = 0xCBF29CE484222325
        for b in text.encode():
            h = (h ^ b) * 0x100000001B3 % 2**64
        return h ^ h >> 32
    return fnv("start " + name) % size, fnv("step " + name) % (size - 1) + 1


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it; ``size`` must be a prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    table, orders = [-1] * size, [_order(s, size) for s in shards]
    at, free = [start for start, _ in orders], size
    while True:
        for shard, (_, step) in enumerate(orders):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def place_on_shards(rows: DataFrame, key: Column, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` (int) and ``shard`` (its name); columns so named are replaced.

    Equal keys share a shard, NULL keys too.  Only the table, which has ``size`` rows whatever
    the input, is broadcast; ``rows`` aren't shuffled.
    """
    spark = rows.sparkSession
    names = F.array(*[F.lit(s) for s in shards])
    claimed = F.split(F.lit(",".join(map(str, lookup_table(shards, size)))), ",")
    table = (spark.range(1).select(F.posexplode(claimed).alias("slot", "shard"))
             .select("slot", F.element_at(names, F.col("shard").cast("int") + 1).alias("shard")))
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write whole rows to one folder per shard, and return them as read back.

    Large shards are split over files and tasks, small ones aren't.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
