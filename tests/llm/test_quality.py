import os

import numpy as np

from matchlab.llm.quality import document_quality, score_quality


def test_held_out_documents_are_told_apart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = document_quality(spark, base).join(labels, "doc_id").where("held_out").collect()
    y, s = np.array([r.quality for r in rows]), np.array([r.score for r in rows])
    order = s.argsort().argsort() + 1
    area = (order[y == 1].sum() - (y == 1).sum() * ((y == 1).sum() + 1) / 2) / ((y == 1).sum() * (y == 0).sum())
    right = [np.mean((s >= 0.5)[y == k] == k) for k in (0, 1)]
    print(area, right)
    assert area > 0.97 and min(right) > 0.9


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (3, ""), (4, "x" * 3_000_000)],
                                 "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_quality(docs, none).collect()
    assert len(rows) == 5 and all(abs(r.score - 0.5) < 1e-9 and r.predicted == 1 for r in rows)
    some = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, some).collect())
    assert score_quality(docs.limit(0), some).count() == 0
