"""Home-win models: scaling, fitting, scoring and the saved state.

Features are standardized with the training rows' mean and population
deviation (1 for a constant column) and fed to a tree ensemble. Team codes stay
plain numbers, not categories, so the trees split on them like on any other
feature.

A fitted state bundles everything scoring needs: the code vocabulary, the
scaling statistics, each code's latest form and the model. It is saved as
one folder of Parquet tables and loaded back whole.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.operators.trees import BoostedTrees, Forest, Trees, bin_edges, packed

# Model settings of the two model families.
FOREST_TREES = 100
FOREST_DEPTH = 10
BOOSTED_ROUNDS = 200
BOOSTED_STEP = 0.05
BOOSTED_DEPTH = 6
MODEL_SEED = 42


def scaling_table(train: DataFrame, features: list[str]) -> DataFrame:
    """(feature_index, feature, mean, scale) from the training rows."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    one = train.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("feature_index"), F.lit(c).alias("feature"),
                        F.col(f"{c}__m").alias("mean"),
                        F.when(F.col(f"{c}__s") == 0, F.lit(1.0))
                         .otherwise(F.col(f"{c}__s")).alias("scale"))
               for i, c in enumerate(features)]
    return one.select(F.inline(F.array(*entries)))


def standardized(scaling: list[tuple[str, float, float]]) -> list[Column]:
    """(value - mean) / scale of each feature.

    ``scaling`` is (feature, mean, scale) in model order; the statistics are
    a handful of numbers and travel with the plan as literals.
    """
    return [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in scaling]


def new_forest(trees: int = FOREST_TREES, depth: int = FOREST_DEPTH) -> Forest:
    return Forest(trees, depth, MODEL_SEED)


def new_boosted(rounds: int = BOOSTED_ROUNDS, step: float = BOOSTED_STEP,
                depth: int = BOOSTED_DEPTH) -> BoostedTrees:
    return BoostedTrees(rounds, step, depth)


@dataclass
class FittedModel:
    """A fitted model with the scaling it was trained under."""
    model: Trees
    scaling: list[tuple[str, float, float]]
    features: list[str]

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` plus an int ``prediction`` column (1 = the host wins)."""
        return df.select("*", self.model.predict(standardized(self.scaling)).alias("prediction"))


def fit(table: DataFrame, features: list[str], estimator: BoostedTrees | Forest, train_filter: Column) -> FittedModel:
    """Fit ``estimator`` on the rows of ``table`` selected by ``train_filter``.

    ``table`` is read a few times, so it should be stored or cached. The training
    rows are dealt out to all cores once, in a packed form that is cached for the fit.
    """
    train = table.where(train_filter)
    stats = scaling_table(train, features).orderBy("feature_index").collect()
    scaling = [(r.feature, float(r.mean) if r.mean is not None else 0.0, float(r.scale or 1.0))
               for r in stats]
    tasks = max(1, min(table.sparkSession.sparkContext.defaultParallelism, train.count() // estimator.task_rows))
    # Rows of a stored or cached table may lie in few partitions, so they are dealt out before any heavy pass.
    data = train.select(*standardized(scaling), "label").repartition(tasks).persist()
    blocks = None
    try:
        edges = bin_edges(data, features)
        blocks = packed(data, edges).persist()
        blocks.count()
        data.unpersist()
        return FittedModel(estimator.fit(blocks, edges), scaling, features)
    finally:
        data.unpersist()
        if blocks is not None:
            blocks.unpersist()


@dataclass
class FittedState:
    """Everything match scoring needs: codes, scaling, latest form, model."""
    fitted: FittedModel
    vocabulary: DataFrame
    latest: DataFrame

    def save(self, path: str) -> None:
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.mode("errorifexists").parquet(os.path.join(path, "codes"))
        self.latest.write.mode("errorifexists").parquet(os.path.join(path, "latest_form"))
        spark.createDataFrame(
            [(i, f, m, s) for i, (f, m, s) in enumerate(self.fitted.scaling)],
            "feature_index int, feature string, mean double, scale double") \
            .write.mode("errorifexists").parquet(os.path.join(path, "scaling"))
        self.fitted.model.save(spark, os.path.join(path, "model"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedState":
        scaling_rows = spark.read.parquet(os.path.join(path, "scaling")) \
            .orderBy("feature_index").collect()
        scaling = [(r.feature, r.mean, r.scale) for r in scaling_rows]
        fitted = FittedModel(Trees.load(spark, os.path.join(path, "model")), scaling, [f for f, _, _ in scaling])
        return FittedState(fitted, spark.read.parquet(os.path.join(path, "codes")),
                           spark.read.parquet(os.path.join(path, "latest_form")))
