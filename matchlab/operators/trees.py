"""Boosted trees and random forests of many rows, grown from histograms.

Every feature is cut into at most ``BINS`` bins, and the rows are packed into
blocks of bin numbers, one byte per value. A level of a tree needs only the sums
of weight and target per node, feature and bin, which each task adds up over its
own blocks; rows themselves never move again.

* Boosted trees are grown one after the other. The driver only adds up one small
  table of sums per task and picks the splits. Rows carry the score that
  earlier trees gave them in a cached copy, renewed with each tree.
* The trees of a forest don't depend on each other: one job per level adds up
  the sums of all trees and finds each tree's splits in a task of its own.

A tree is complete: nodes that don't split send all of their rows left.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
# Rows per block: few enough for a processor's cache.
BLOCK_ROWS = 1 << 16
# Up to so many nodes, two features are counted together.
PAIRED_NODES = 16
# So many upper levels are walked node by node: that reads the bins in sequence.
WALKED_LEVELS = 6
# Scores are computed anew from all trees after so many, so that a lost copy needs few steps to restore.
SCORED_STEPS = 50

BLOCK_TYPE = "block long, bins binary, label binary"
TREE_TYPE = "tree int, feature array<int>, cut array<int>, leaf array<double>"


def bin_edges(rows: DataFrame, features: list[str]) -> list[list[float]]:
    """Each feature's inner bin edges: quantiles over all rows."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.nanvl(c, F.lit(None)), shares, 10_000).alias(c) for c in features]).first()
    return [sorted(set(found[c] or [])) for c in features]


def binned(columns: list[np.ndarray], edges: list[list[float]]) -> np.ndarray:
    """The bins of each column; missing values are in the first bin."""
    return np.stack([np.searchsorted(e, np.where(np.isnan(c), -np.inf, c)).astype(np.uint8)
                     for c, e in zip(columns, edges)])


def packed(rows: DataFrame, edges: list[list[float]]) -> DataFrame:
    """Blocks of ``rows``, which hold the features and then the label."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count, block = [], 0, TaskContext.get().partitionId() << 32

        def one() -> pd.DataFrame:
            bins, labels = (np.concatenate(part, axis=-1) for part in zip(*held))
            return pd.DataFrame({"block": [block], "bins": [bins.tobytes()], "label": [labels.tobytes()]})

        for batch in batches:
            columns = [batch[c].to_numpy(float) for c in batch]
            held.append((binned(columns[:-1], edges), columns[-1].astype(np.uint8)))
            count += len(batch)
            if count >= BLOCK_ROWS:
                yield one()
                held, count, block = [], 0, block + 1
        if held:
            yield one()

    return rows.mapInPandas(pack, BLOCK_TYPE)


def unpacked(bins: bytes, label: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bins per feature and the labels of a block."""
    labels = np.frombuffer(label, np.uint8)
    return np.frombuffer(bins, np.uint8).reshape(-1, len(labels)), labels


def bin_sums(bins: np.ndarray, node: np.ndarray, nodes: int, target: np.ndarray,
             weight: np.ndarray | None = None) -> np.ndarray:
    """Sums of weight and of target, per node, feature and bin."""
    def sums(first: np.ndarray, column: np.ndarray, cells: int) -> np.ndarray:
        cell = first + column
        return np.stack([np.bincount(cell, weight, nodes * cells), np.bincount(cell, target, nodes * cells)])

    if nodes > PAIRED_NODES:
        first = node * BINS
        return np.stack([sums(first, b, BINS).reshape(2, nodes, BINS) for b in bins], axis=2)
    first, out = node * BINS ** 2, []
    for i in range(0, len(bins), 2):
        two = bins[i].astype(np.uint16) * BINS + bins[min(i + 1, len(bins) - 1)]
        both = sums(first, two, BINS ** 2).reshape(2, nodes, BINS, BINS)
        out += [both.sum(axis=3), both.sum(axis=2)]
    return np.stack(out[:len(bins)], axis=2)


def best_splits(sums: np.ndarray, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature and its last bin that goes left; the children's sums of weight and target.

    The split with the least squared error is taken, of the ``allowed`` features of a node.
    """
    left = sums.cumsum(axis=3)
    total = left[:, :, :1, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - total[1] ** 2 / total[0]
    gain[(left[0] <= 0) | (right[0] <= 0)] = 0
    if allowed is not None:
        gain[~allowed] = 0
    gain = gain.reshape(len(gain), -1)
    # Rounding alone makes no split; the last bin of any feature sends all rows left.
    best = np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), BINS - 1)
    feature, cut = np.divmod(best, BINS)
    nodes = np.arange(len(best))
    children = np.stack([left[:, nodes, feature, cut], right[:, nodes, feature, cut]], axis=2)
    return feature, cut, children.reshape(2, -1)


def means(children: np.ndarray) -> np.ndarray:
    """The mean target of each leaf; 0 where no row arrives."""
    return np.divide(children[1], children[0], out=np.zeros(children.shape[1]), where=children[0] > 0)


def descend(bins: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The node that each row reaches below some levels of (feature, cut) per node."""
    node, inside = np.zeros(bins.shape[1], np.uint8), [np.ones(bins.shape[1], bool)]
    for feature, cut in levels[:WALKED_LEVELS]:
        below, right = [], np.zeros(len(node), bool)
        for here, f, c in zip(inside, feature, cut):
            moved = here & (bins[f] > c)
            right |= moved
            below += [here ^ moved, moved]
        node, inside = node + node + right, below
    node = node.astype(np.int64)
    if len(levels) > WALKED_LEVELS:
        rows, flat = np.arange(len(node)), bins.reshape(-1)
        for feature, cut in levels[WALKED_LEVELS:]:
            node = 2 * node + (flat.take((feature * len(rows)).take(node) + rows) > cut.take(node))
    return node


def grow(depth: int, add_up: Callable[[list, np.ndarray | None], np.ndarray]) -> tuple[list, np.ndarray]:
    """The levels and leaves of a tree.

    ``add_up`` gives the sums of all rows below some levels. Of two nodes with
    one parent it counts only the smaller: the other has the rest of the parent's sums.
    """
    levels, sums = [], add_up([], None)
    while True:
        feature, cut, children = best_splits(sums)
        levels.append((feature, cut.astype(np.uint8)))
        if len(levels) == depth:
            return levels, means(children)
        small = children[0].reshape(-1, 2).argmin(axis=1)
        part = add_up(levels, small)
        both = np.stack([part, sums - part], axis=2)
        order = np.stack([small, 1 - small], axis=1)[None, :, :, None, None]
        sums = np.take_along_axis(both, order, axis=2).reshape(2, -1, *part.shape[2:])


@dataclass
class Trees:
    """Fitted trees: the sum of a row's leaves is above 0 where label 1 is likelier."""
    edges: list[list[float]]
    trees: list[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]

    def sums(self, columns: list[np.ndarray]) -> np.ndarray:
        """The sum of each row's leaves."""
        bins = binned(columns, self.edges)
        return sum((leaf.take(descend(bins, levels)) for levels, leaf in self.trees), np.zeros(bins.shape[1]))

    def predict(self, columns: list[Column]) -> Column:
        """1 where label 1 is likelier, else 0."""
        @F.pandas_udf("int")
        def picked(values: pd.DataFrame) -> pd.Series:
            return pd.Series((self.sums([values[c].to_numpy(float) for c in values]) > 0).astype("int32"))

        return picked(F.struct(*[c.alias(f"f{i}") for i, c in enumerate(columns)]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and bin edges as two tables under ``path``."""
        rows = [(i, *[np.concatenate(part).tolist() for part in zip(*levels)], leaf.tolist())
                for i, (levels, leaf) in enumerate(self.trees)]
        spark.createDataFrame(rows, TREE_TYPE).coalesce(1) \
            .write.mode("errorifexists").parquet(os.path.join(path, "trees"))
        spark.createDataFrame(list(enumerate(self.edges)), "feature_index int, edges array<double>").coalesce(1) \
            .write.mode("errorifexists").parquet(os.path.join(path, "edges"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Trees":
        edges = spark.read.parquet(os.path.join(path, "edges")).orderBy("feature_index").collect()
        trees = spark.read.parquet(os.path.join(path, "trees")).orderBy("tree").collect()
        # Level n has 2^n nodes.
        split = [2 ** n - 1 for n in range(1, len(trees[0].leaf).bit_length() - 1)]
        return Trees([r.edges for r in edges], [
            (list(zip(np.split(np.array(r.feature), split), np.split(np.array(r.cut, np.uint8), split))), np.array(r.leaf))
            for r in trees])


@dataclass
class BoostedTrees:
    """Each tree corrects the errors that the trees before it leave (logistic loss)."""
    rounds: int
    step: float
    depth: int
    #: Training rows that are worth a task of their own: its passes are short.
    task_rows: int = 1 << 16

    def fit(self, blocks: DataFrame, edges: list[list[float]]) -> Trees:
        """Fit on :func:`packed` blocks."""
        fresh = blocks.select("bins", "label").rdd.map(lambda r: unpacked(*r)).map(
            lambda r: (r[0], 2 * r[1].astype(np.int8) - 1, np.zeros(len(r[1]), np.float32), None))
        trees: list = []
        scored = None
        for i in range(self.rounds):
            start = 0 if i % SCORED_STEPS == 0 else i - 1
            before, scored = scored, (fresh if start == 0 else scored).map(rescored(trees[start:])).persist(
                StorageLevel.MEMORY_AND_DISK)
            levels, leaf = grow(self.depth, lambda levels, small: level_sums(scored, levels, small))
            trees.append((levels, leaf * (self.step if i else 1.0)))
            if before is not None:
                before.unpersist()
        if scored is not None:
            scored.unpersist()
        return Trees(edges, trees)


def rescored(trees: list) -> Callable[[tuple], tuple]:
    """Adds the leaves of ``trees`` to a block's scores; the new target is the slope of the loss there."""
    def renew(block: tuple) -> tuple:
        bins, sign, score, _ = block
        for levels, leaf in trees:
            score = score + leaf.take(descend(bins, levels)).astype(np.float32)
        # The first tree fits the labels themselves.
        target = 4 * sign / (1 + np.exp(2 * sign * score)) if score.any() else sign.astype(np.float32)
        return bins, sign, score, target

    return renew


def level_sums(blocks: RDD, levels: list, small: np.ndarray | None) -> np.ndarray:
    """The sums of all rows below ``levels``; with ``small``, of one child (0 or 1) of each node above."""
    def add_up(part: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = None
        for bins, _, _, target in part:
            node, target = descend(bins, levels), target.astype(float)
            if small is not None:
                rows = np.flatnonzero((node & 1) == small.take(node >> 1))
                bins, node, target = bins.take(rows, axis=1), node.take(rows) >> 1, target.take(rows)
            sums = bin_sums(bins, node, 1 if small is None else len(small), target)
            total = sums if total is None else total + sums
        if total is not None:
            yield total

    return sum(blocks.mapPartitions(add_up).collect())


@dataclass
class Forest:
    """Trees of resampled rows; each node chooses among a few random features."""
    trees: int
    depth: int
    seed: int
    task_rows: int = 1 << 12

    def fit(self, blocks: DataFrame, edges: list[list[float]]) -> Trees:
        """Fit on :func:`packed` blocks, all trees level by level."""
        width, tries = len(edges), int(np.ceil(np.sqrt(len(edges))))
        levels, leaves = [[] for _ in range(self.trees)], [np.zeros(1)] * self.trees
        for level in range(self.depth):
            def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                held = [(r.block, *unpacked(r.bins, r.label)) for batch in batches for r in batch.itertuples()]
                for tree in range(self.trees if held else 0):
                    sums = 0
                    for block, bins, label in held:
                        drawn = np.random.default_rng([self.seed, tree, block]).integers(0, len(label), len(label))
                        weight = np.bincount(drawn, minlength=len(label)).astype(float)
                        node = descend(bins, levels[tree])
                        sums = sums + bin_sums(bins, node, 2 ** level, weight * label, weight)
                    # Whole numbers: rows are drawn a whole number of times.
                    yield pd.DataFrame({"tree": [tree], "sums": [sums.astype(np.int32).tobytes()]})

            def split(parts: pd.DataFrame) -> pd.DataFrame:
                tree = int(parts["tree"].iloc[0])
                sums = sum(np.frombuffer(s, np.int32).astype(float) for s in parts["sums"]).reshape(2, -1, width, BINS)
                drawn = np.random.default_rng([self.seed, tree, level]).random((sums.shape[1], width))
                feature, cut, children = best_splits(sums, drawn.argsort(axis=1).argsort(axis=1) < tries)
                # A leaf votes for label 1 with the share of its rows above one half.
                leaf = np.where(children[0] > 0, means(children) - 0.5, 0)
                return pd.DataFrame({"tree": [tree], "feature": [feature], "cut": [cut], "leaf": [leaf]})

            for r in (blocks.mapInPandas(add_up, "tree int, sums binary").groupBy("tree")
                      .applyInPandas(split, TREE_TYPE).collect()):
                levels[r.tree].append((np.array(r.feature), np.array(r.cut, np.uint8)))
                leaves[r.tree] = np.array(r.leaf)
        return Trees(edges, list(zip(levels, leaves)))
