import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.operators import models as M, trees as T


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on two of three features."""
    return spark.range(0, 6000, 1, 3).selectExpr(
        "double(id % 7) a", "double(id % 11) b", "double(id % 5) c", "int(id % 7 > 3 or id % 11 = 2) label").persist()


@pytest.fixture(scope="module")
def blocks(rows):
    edges = T.bin_edges(rows, ["a", "b", "c"])
    return T.packed(rows, edges).persist(), edges


def accuracy(model, rows):
    return rows.select((model.predict([rows["a"], rows["b"], rows["c"]]) == rows["label"]).cast("int").alias("hit")) \
        .agg({"hit": "avg"}).first()[0]


def plain_sums(bins, node, nodes, target):
    out = np.zeros((2, nodes, len(bins), T.BINS))
    for feature, column in enumerate(bins):
        for n, b, t in zip(node, column, target):
            out[:, n, feature, b] += (1, t)
    return out


@pytest.mark.parametrize("nodes", [1, 4, 2 * T.PAIRED_NODES])
def test_sums_per_node_feature_and_bin(nodes):
    rng = np.random.default_rng(1)
    bins, node, target = rng.integers(0, T.BINS, (3, 500), np.uint8), rng.integers(0, nodes, 500), rng.random(500)
    assert np.allclose(T.bin_sums(bins, node, nodes, target), plain_sums(bins, node, nodes, target))


def test_rows_descend_one_by_one_to_the_same_node():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, T.BINS, (3, 200), np.uint8)
    levels = [(rng.integers(0, 3, 2 ** n), rng.integers(0, T.BINS, 2 ** n, np.uint8)) for n in range(T.WALKED_LEVELS + 2)]
    for depth in range(len(levels) + 1):
        for row, found in zip(bins.T, T.descend(bins, levels[:depth])):
            node = 0
            for feature, cut in levels[:depth]:
                node = 2 * node + int(row[feature[node]] > cut[node])
            assert node == found


def test_boosted_trees_equal_trees_of_all_rows_at_once(rows, blocks):
    packed, edges = blocks
    fitted = T.BoostedTrees(rounds=3, step=0.5, depth=3).fit(packed, edges)
    table = rows.toPandas()
    bins, sign = T.binned([table[c].to_numpy() for c in "abc"], edges), 2.0 * table["label"].to_numpy() - 1
    score = np.zeros(len(sign))
    for i, (levels, leaf) in enumerate(fitted.trees):
        target = 4 * sign / (1 + np.exp(2 * sign * score)) if i else sign
        for level in range(3):
            node = T.descend(bins, levels[:level])
            feature, cut, _ = T.best_splits(plain_sums(bins, node, 2 ** level, target))
            assert (T.descend(bins, [*levels[:level], (feature, cut)]) == T.descend(bins, levels[:level + 1])).all()
        node = T.descend(bins, levels)
        for n in set(node):
            assert leaf[n] == pytest.approx((0.5 if i else 1) * target[node == n].mean(), abs=1e-5)
        score += leaf[node]


def test_fits_find_the_rule_and_can_be_stored(spark, rows, blocks, tmp_path):
    for name, kind in (("boosted", T.BoostedTrees(5, 0.5, 4)), ("forest", T.Forest(15, 6, 42))):
        model = kind.fit(*blocks)
        assert accuracy(model, rows) > 0.98
        model.save(spark, str(tmp_path / name))
        columns = [np.arange(9.0), np.arange(9.0)[::-1], np.full(9, np.nan)]
        assert (T.Trees.load(spark, str(tmp_path / name)).sums(columns) == model.sums(columns)).all()


def test_rows_of_one_partition_are_dealt_out_before_quantiles(spark, monkeypatch):
    # Made-up rows in a single partition, as a small stored table has them.
    table = spark.range(0, 4000, 1, 1).selectExpr("double(id % 9) a", "double(id % 4) b", "int(id % 9 > 4) label")
    seen, edges = [], M.bin_edges
    monkeypatch.setattr(M, "bin_edges", lambda rows, features: (seen.append(rows.rdd.getNumPartitions()), edges(rows, features))[1])
    M.fit(table, ["a", "b"], T.BoostedTrees(1, 0.5, 2, task_rows=1000), F.lit(True))
    assert seen == [4]
