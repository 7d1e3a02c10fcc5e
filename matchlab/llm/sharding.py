"""Shards for documents by jump consistent hashing.

A document's key alone decides its shard, so no table of the ring is kept. When
a shard is appended, a document either stays or moves to the new shard, and
only the share that the new shard needs moves. Everything here is built from
Spark's own functions.

A null key is a key like any other. Documents with the same key share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents, whole_text
from matchlab.operators.ordering import with_position
from matchlab.session import new_run_dir

SHARDS = 8
#: Multiplier of the published method's generator: the next key is key * MULTIPLIER + 1 modulo 2^64.
MULTIPLIER = 2862933555777941757
#: Rows that one task numbers at a time, on average.
NUMBERED_ROWS = 1 << 16


def _next_key(key: Column) -> Column:
    # Decimals, because a product of longs beyond 64 bits is an error.
    product = key * F.lit(MULTIPLIER).cast("decimal(19,0)") + F.lit(1)
    return (product % F.lit(str(1 << 64)).cast("decimal(20,0)")).cast("decimal(20,0)")


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a long key among ``shards`` shards.

    Follows the key's jumps from shard to shard until one would pass the last
    shard. Every jump goes up, so there are fewer jumps than shards.
    """
    wide = key.cast("decimal(20,0)")
    unsigned = F.when(key < 0, wide + F.lit(str(1 << 64)).cast("decimal(20,0)")).otherwise(wide)

    def jump(at: Column, _: Column) -> Column:
        top = F.call_function("div", at["key"], F.lit(1 << 33).cast("decimal(20,0)"))
        to = F.floor((at["shard"] + 1) * (F.lit(float(1 << 31)) / (top + 1).cast("double")))
        return F.when(to < shards, F.struct(to.alias("shard"), _next_key(at["key"]).alias("key"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"),
                     _next_key(unsigned.cast("decimal(20,0)")).alias("key"))
    return F.aggregate(F.array_repeat(F.lit(0), shards - 1), start, jump, lambda at: at["shard"].cast("int"))


def with_shard(docs: DataFrame, shards: int, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``name``, replacing a column of that name.

    The key may have any type that Spark can hash.
    """
    return docs.withColumn(name, jump_shard(F.xxhash64(key), shards))


def place_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: its shard, its slot in the shard, and its shard if there were one more.

    Returns doc_id, size (bytes of the text plus 1; a null text has none),
    text_crc32, law (``key``: the key and the number of shards decide), shard,
    slot (from 0 without gaps within a shard) and grown_shard. The texts are
    read once; slots are numbered on the narrow rows, in parts of a shard.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "shards")
    raw = whole_text().cast("binary")
    rows = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"),
                       F.crc32(raw).alias("text_crc32"), F.lit("key").alias("law"))
    with_shard(with_shard(rows, shards), shards + 1, name="grown_shard").write.parquet(path)
    placed = spark.read.parquet(path)
    parts = placed.count() // NUMBERED_ROWS + 1
    order = F.xxhash64("doc_id", "size", "text_crc32")
    numbered = with_position(placed.withColumn("part", F.pmod(order, F.lit(parts))), ["doc_id", "size", "text_crc32"],
                             keys=["shard"], split=["part"], name="slot", start=0)
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place among eight shards."""
    return place_documents(read_documents(spark, base_dir))
