"""Shards of a dataset by jump consistent hashing, with built-in Spark expressions only.

A key's shard depends on the key and the number of shards alone; there is no table of
shards to keep. With one more shard, only the share of rows that the new shard takes moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_A_BLOCK = 1_000_000


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (int, 0 to ``shards`` - 1) of a key; a NULL key is a key of its own.

    The key jumps from shard to shard: from shard ``b``, a pseudo-random number that depends
    only on the key and ``b`` says at which number of shards it moves on, and to which shard.
    It stays where the next jump would leave the given number of shards.
    """
    def jump(state: Column, _: Column) -> Column:
        at = state["to"]
        random = (F.xxhash64(key, at).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(1)) / F.lit(float(1 << 53))
        onward = F.least(F.floor((at + 1) / random), F.lit(shards)).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), onward.alias("to"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", rows_a_block: int = ROWS_A_BLOCK) -> DataFrame:
    """Add ``shard``, ``slot`` (long, gapless from 0 in each shard) and ``grown_shard`` (the shard
    that the key would have if there were one more).

    Rows are numbered in blocks of about ``rows_a_block`` rows of one shard, and each block
    begins where the blocks before it end, so no task sees a whole shard. Repeated keys share
    a shard and get slots of their own.
    """
    blocks = docs.count() // (shards * rows_a_block) + 4
    spread = docs.withColumns({
        "shard": jump_hash(F.col(key), shards),
        "grown_shard": jump_hash(F.col(key), shards + 1),
        "_block": F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(blocks)),
    })
    sizes = spread.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("shard", "_block", F.coalesce(before, F.lit(0)).alias("_base"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key)) - 1
    numbered = spread.withColumn("_place", place).join(bases, ["shard", "_block"])
    return numbered.select(*[c for c in docs.columns if c not in ("shard", "slot", "grown_shard")],
                           "shard", (F.col("_base") + F.col("_place")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, folder: str) -> None:
    """Write sharded documents to one folder per shard (``shard=0``, ...), each as several files."""
    docs.write.partitionBy("shard").parquet(folder)
