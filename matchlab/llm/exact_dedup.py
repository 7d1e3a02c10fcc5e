"""Exact duplicates by a stateful stream of content digests.

Documents land in a folder and are streamed from there in micro-batches. The
keyed state lives on shared disk, has no expiry and never has to fit in memory:
for every digest it holds the stable identifier of the row that stays (the
largest ``doc_id``), the number of rows seen, and the place where a text with
that digest has landed. A micro-batch adds the entries it changed, and reading
the state folds them by digest.

Wherever a micro-batch repeats a digest, or hits one of an earlier micro-batch,
the full texts are compared byte by byte; those of earlier ones are read again
from their places. Digests that turn out to stand for several texts are noted
beside the state, and their rows are grouped by text instead.

Texts are equal when they are identical after lower-casing A-Z. A null text
counts as empty, repeated rows count as separate members of their group, and
rows with a null ``doc_id`` take part but stay only in groups without any id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import lower_ascii, read_documents, whole_text, with_group
from matchlab.session import new_run_dir
from matchlab.sources.store import BatchTable

#: Columns of landed documents; ``place`` is a number that no other landed row has.
LANDED = "doc_id long, text string, digest string, text_sha256 string, place long"
#: Hits are hashed to this many slots; their table, one number per slot at most, is
#: broadcast to keep the texts of single documents out of the shuffle.
HIT_SLOTS = 1 << 18
#: Micro-batches that a whole table is streamed in.
MICRO_BATCHES = 4


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def state_table(spark: SparkSession, state_dir: str) -> BatchTable:
    """The entries that each micro-batch added to the state."""
    return BatchTable(spark, f"{state_dir}/entries", "digest string, keep_id long, group_size long, place long")


def collision_table(spark: SparkSession, state_dir: str) -> BatchTable:
    """The digests that each micro-batch found to stand for several texts."""
    return BatchTable(spark, f"{state_dir}/collisions", "digest string")


def possible_hits(rows: DataFrame, column: str, hits: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among ``hits``, and few others."""
    slot = F.pmod(F.xxhash64(column), F.lit(HIT_SLOTS))
    return rows.withColumn("slot", slot).join(F.broadcast(hits.select(slot.alias("slot")).distinct()), "slot", "left_semi")


def different_texts(texts: DataFrame) -> DataFrame:
    """The digests that stand for several texts; copies are reduced to one per task before they meet."""
    return texts.select("digest", "text").distinct().groupBy("digest").count().where("count > 1").select("digest")


def update_state(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Fold the documents that have landed since the last call into the state; return when caught up.

    Each micro-batch adds its entries once; a replay finds them there. Calling
    this again with the same ``checkpoint`` goes on after the last finished batch.
    """
    state, collisions = state_table(spark, state_dir), collision_table(spark, state_dir)

    def remember(batch: DataFrame, batch_id: int) -> None:
        new = state.add(batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                                                    F.min("place").alias("place")), batch_id)
        stored = state.read(but=batch_id).select("digest", "place").join(new.select("digest"), "digest", "left_semi")
        repeated = new.where("group_size > 1").select("digest").union(stored.select("digest"))
        landed = spark.read.schema(LANDED).parquet(landing)
        texts = possible_hits(batch, "digest", repeated).unionByName(possible_hits(landed, "place", stored))
        collisions.add(different_texts(texts), batch_id)

    stream = spark.readStream.schema(LANDED)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    (stream.parquet(landing).writeStream.foreachBatch(remember).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The entry of every digest seen so far: digest, keep_id, group_size, place."""
    return (state_table(spark, state_dir).read().groupBy("digest")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.min("place").alias("place")))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each row's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    ``digest`` maps the normalised text to the state's key. Any function will
    do for right results; a weak one only makes the byte comparison split
    more groups.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact-copies")
    landing, state_dir = f"{run}/landing", f"{run}/state"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), lower_ascii(whole_text()).alias("text"))
     .select("doc_id", "text", digest(F.col("text")).alias("digest"), sha256(F.col("text")).alias("text_sha256"),
             F.monotonically_increasing_id().alias("place")).write.parquet(landing))
    landed = spark.read.schema(LANDED).parquet(landing)
    update_state(spark, landing, state_dir, f"{run}/checkpoint", -(-len(landed.inputFiles()) // MICRO_BATCHES))

    n_rows = landed.count()
    rows = landed.select("doc_id", "digest", "text_sha256")
    state = read_state(spark, state_dir).drop("place")
    collisions = collision_table(spark, state_dir).read().select("digest").distinct()
    if collisions.isEmpty():
        groups = with_group(rows, state, "digest", n_rows)
    else:
        split = landed.join(collisions, "digest", "left_semi").select("doc_id", "text", "text_sha256")
        by_text = split.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        groups = (with_group(rows.join(collisions, "digest", "left_anti"), state, "digest", n_rows).drop("digest")
                  .unionByName(with_group(split, by_text, "text", n_rows).drop("text")))
    return groups.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether the document stays."""
    return find_copies(read_documents(spark, base_dir))
