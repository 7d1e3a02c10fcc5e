"""From raw documents to tokens: filter, drop copies and leaks, encode.

Each stage takes all documents that the stage before it kept, as a written
table, and returns those that go on; the last returns their tokens. Documents
are judged row by row, also where several share an id or have none.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.bpe import TOKENIZER_FILE, tokenize
from matchlab.llm.corpus import read_documents, whole_text
from matchlab.llm.decontamination import find_leaks
from matchlab.llm.exact_dedup import find_copies
from matchlab.llm.quality import held_out, score_quality
from matchlab.llm.simhash_dedup import near_copies
from matchlab.session import new_run_dir, table_path


def _with_key(docs: DataFrame, nulls: Callable[[str], Column] = F.asc_nulls_last) -> tuple[DataFrame, str]:
    """``docs`` with a unique long for each row that follows the order of ids, and that column's name.

    It is the id itself where all rows have one of their own. Otherwise the rows are sorted
    by id (those without one where ``nulls`` puts them), numbered and written.
    """
    key = "row"
    while key in docs.columns:
        key += "_"
    shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if shared.isEmpty():
        return docs.withColumn(key, F.col("doc_id").cast("long")), key
    path = new_run_dir(docs.sparkSession, "numbered")
    (docs.orderBy(nulls("doc_id"), F.xxhash64(whole_text())).withColumn(key, F.monotonically_increasing_id())
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path), key


def _texts(docs: DataFrame, key: str) -> DataFrame:
    return docs.select(F.col(key).alias("doc_id"), "text")


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose key isn't among the ids of ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(key)), key, "left_anti").drop(key)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs, key = _with_key(docs)
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~held_out())
    labels = docs.select("doc_id", key).join(labels, "doc_id").select(F.col(key).alias("doc_id"), "quality")
    return _without(docs, key, score_quality(_texts(docs, key), labels).where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the row with the largest id of each group of equal texts."""
    docs, key = _with_key(docs, F.asc_nulls_first)
    return _without(docs, key, find_copies(_texts(docs, key)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the row with the least id of each group of near copies."""
    docs, key = _with_key(docs)
    return _without(docs, key, near_copies(_texts(docs, key)).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold test items of the benchmark."""
    docs, key = _with_key(docs)
    return _without(docs, key, find_leaks(_texts(docs, key), spark.read.parquet(table_path(base_dir, "benchmark"))))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize(docs.select("doc_id", "text"), path).select("doc_id", "ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs, folder = read_documents(spark, base_dir), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
