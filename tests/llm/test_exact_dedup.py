import hashlib

from pyspark.sql import functions as F

from matchlab.llm import corpus, exact_dedup
from matchlab.llm.exact_dedup import LANDED, collision_table, find_copies, read_state, state_table, update_state

# Made-up rows: copies by case, a null and an empty text, non-ASCII case pairs, repeated rows.
ROWS = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, "É"), (6, "é"),
        (7, "x" * 50_000), (8, "X" * 50_000), (9, "other"), (10, "SAME TEXT")]


def expected(rows):
    low = {i: "".join(c.lower() if c < "\x80" else c for c in t or "") for i, t in rows}
    out = {}
    for i, t in low.items():
        same = [j for j in low if low[j] == t]
        out[i] = (max(same), len(same), max(same) == i, hashlib.sha256(t.encode()).hexdigest())
    return out


def collect(df):
    return {r[0]: tuple(r[1:5]) for r in df.collect()}


def test_groups_match_brute_force_and_extra_columns_do_not_clash(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit("z"))
    assert collect(find_copies(docs)) == expected(ROWS)


def test_texts_with_one_digest_are_told_apart_by_their_bytes(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    weak = find_copies(docs, digest=lambda text: F.length(text).cast("string"))
    assert collect(weak) == expected(ROWS)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in find_copies(docs).collect()] == [(1, 1, 2, True)] * 2
    assert find_copies(docs.limit(0)).count() == 0


def land(spark, rows, landing):
    (spark.createDataFrame([(i, text, digest, "", place) for i, text, digest, place in rows], LANDED)
     .coalesce(1).write.mode("append").parquet(landing))


def test_later_arrivals_meet_the_state_of_earlier_ones(spark, tmp_path):
    landing, state, checkpoint = (str(tmp_path / x) for x in ("landing", "state", "checkpoint"))
    for rows in ([(1, "a", "A", 0), (5, "b", "B", 1)], [(3, "a", "A", 2), (2, "b", "B", 3)]):
        land(spark, rows, landing)
        update_state(spark, landing, state, checkpoint)
    assert sorted(tuple(r) for r in read_state(spark, state).collect()) == [("A", 3, 2, 0), ("B", 5, 2, 1)]
    assert collision_table(spark, state).read().isEmpty()


def test_a_hit_is_compared_with_the_text_that_landed_earlier(spark, tmp_path):
    landing, state, checkpoint = (str(tmp_path / x) for x in ("landing", "state", "checkpoint"))
    # Made-up digests: the two texts under "A" differ, those under "B" don't.
    for rows in ([(1, "a", "A", 0), (2, "b", "B", 1)], [(3, "other", "A", 2)], [(4, "b", "B", 3)]):
        land(spark, rows, landing)
        update_state(spark, landing, state, checkpoint)
    found = collision_table(spark, state).read().collect()
    assert [(r.digest, int(r.batch)) for r in found] == [("A", 1)]


def test_a_table_is_streamed_in_several_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "new_run_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(corpus, "LARGE_GROUPS", 4)
    rows = [(i, f"text {i % 7 * (i % 2)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert collect(find_copies(docs)) == expected(rows)
    assert len(state_table(spark, f"{tmp_path}/state").batches()) == exact_dedup.MICRO_BATCHES
