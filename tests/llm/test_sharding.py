import zlib
from collections import Counter

from pyspark.sql import functions as F

from matchlab.llm.sharding import jump_shard, place_documents, with_shard


def plain_jump(key, shards):
    """The published loop, in Python integers."""
    key, at, to = key % 2 ** 64, -1, 0
    while to < shards:
        at = to
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        to = int((at + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return at


def test_equal_to_the_published_loop(spark):
    keys = [0, 1, -1, 2 ** 63 - 1, -2 ** 63, *range(2, 400), *[k * 10 ** 15 for k in range(-200, 200)]]
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 8, 9, 100):
        for r in df.select("key", jump_shard(F.col("key"), shards).alias("shard")).collect():
            assert r.shard == plain_jump(r.key, shards), (r.key, shards)


def test_places(spark):
    texts = ["", None, "é", "same", "same", "long " * 5000]
    rows = [(i, texts[i % 6], "x") for i in range(3000)] + [(7, "one", "x")] * 50 + [(None, None, None)] * 2
    got = place_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string")).collect()
    assert len(got) == len(rows)
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 460
    moved = [r for r in got if r.grown_shard != r.shard]
    assert all(r.grown_shard == 8 for r in moved) and 200 < len(moved) < 500
    assert len({(r.doc_id, r.shard) for r in got}) == len({r.doc_id for r in got})


def test_no_documents_and_text_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert place_documents(empty).count() == 0
    named = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "shard string, n int")
    shards = {r.n: r.shard for r in with_shard(named, 5, key="shard").collect()}
    assert shards[1] == shards[2] and set(shards.values()) <= set(range(5))
