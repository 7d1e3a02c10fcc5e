import os

import corpus_pipeline
from matchlab.llm.corpus import read_documents


def test_stages_keep_columns_and_drop_only_what_they_reject(spark, small_dir, tmp_path):
    docs = read_documents(spark, small_dir)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").distinct().count() == kept.count()
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]


def test_run_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, odd).columns == ["doc_id", "ids", "decoded"]


def test_documents_without_an_id_are_dropped_one_by_one(spark):
    rows = [(1, "first text"), (None, "first text"), (None, "clean text"), (None, "twice"), (None, "twice"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(5, "first text", "a", "x"), (5, "unique text", "b", "y"), (9, "First text", "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, dropped_id string")
    for stage, kept in ((corpus_pipeline.drop_exact_copies, rows[1:]), (corpus_pipeline.drop_near_copies, rows[:2])):
        found = stage(spark, docs, "")
        assert sorted(map(tuple, found.collect())) == sorted(kept) and found.columns == docs.columns


def test_leaks_and_bad_quality_leave_other_rows_with_their_id(spark, tmp_path):
    item = " ".join(f"word{k}" for k in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(5, f"see {item}"), (5, "clean text"), (None, "other text")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["clean text", "other text"]
    good, bad = "the match was good and fair", "zz qq xx zz"
    rows = [(k, good if k % 2 else bad) for k in range(400)] + [(900, f"{good} today"), (900, f"{bad} yy")]
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept)) == [r for r in rows if good in r[1]]
