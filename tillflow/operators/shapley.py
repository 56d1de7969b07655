"""Exact Shapley attributions of a boosted-tree model, per row, in log-odds.

MLlib has no Shapley values, so the fitted trees are read from the saved
model's node table (split, children, prediction and training row count per
node) and the model's ``treeWeights``.  The value
of a feature subset S for a row is the tree output when features in S follow
the row and the others are averaged over the training rows reaching each node
(weights = node row counts), the path-dependent expectation used by TreeSHAP
(Lundberg, Erion and Lee, 2018).  The values are exact and are computed leaf by leaf,
in time that grows with the depth of the trees and not with the number of features.

The trees (bounded by rounds x 2^(depth+1) nodes) are broadcast to executors,
and attributions are computed per Arrow batch with NumPy in ``mapInPandas``.
MLlib's probability is ``sigmoid(2 * margin)``, so log-odds are twice the
weighted tree sum and so are the attributions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ship this module's code with the task so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Tree:
    feature: np.ndarray  # split feature per node, -1 for a leaf
    threshold: np.ndarray  # go left when value <= threshold
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # node prediction
    count: np.ndarray  # training rows reaching the node
    weight: float


def read_trees(spark: SparkSession, gbt_model, saved_path: str) -> list[Tree]:
    """Node tables of every tree of a fitted GBT model.

    ``saved_path`` is where the model itself was saved with its public
    writer; its ``data`` folder holds one row per tree node.  Only the model,
    bounded by rounds x 2^(depth+1) nodes, reaches the driver.
    """
    rows = spark.read.parquet(f"{saved_path.rstrip('/')}/data").collect()
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(int(r["treeID"]), []).append(r["nodeData"])
    trees = []
    for tree_id, weight in enumerate(gbt_model.treeWeights):
        nodes = by_tree.get(tree_id, [])
        n = len(nodes)
        feature = np.full(n, -1, dtype=np.int64)
        threshold = np.zeros(n)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        value = np.zeros(n)
        count = np.zeros(n)
        for node in nodes:
            k = node["id"]
            value[k] = node["prediction"]
            count[k] = node["rawCount"]
            if node["leftChild"] >= 0:
                feature[k] = node["split"]["featureIndex"]
                threshold[k] = node["split"]["leftCategoriesOrThreshold"][0]
                left[k] = node["leftChild"]
                right[k] = node["rightChild"]
        trees.append(Tree(feature, threshold, left, right, value, count, float(weight)))
    return trees


@dataclass
class Leaf:
    """A leaf's part of the model output, and per feature on its path the range
    ``(low, high]`` that leads to it and the share of training rows that take it."""

    value: float
    features: list[int]
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def leaves_of(tree: Tree) -> Iterator[Leaf]:
    """The leaves of a tree; several splits on one feature make one range."""
    pending: list[tuple[int, dict[int, tuple[float, float, float]]]] = [(0, {})]
    while pending:
        node, path = pending.pop()
        f = int(tree.feature[node])
        if f < 0:
            ranges = np.array(list(path.values())).reshape(-1, 3)
            yield Leaf(tree.weight * tree.value[node], list(path), *ranges.T)
            continue
        total = tree.count[tree.left[node]] + tree.count[tree.right[node]]
        low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
        for child, own in (
            (tree.left[node], (low, min(high, tree.threshold[node]))),
            (tree.right[node], (max(low, tree.threshold[node]), high)),
        ):
            ratio = tree.count[child] / total if total > 0 else 0.5
            pending.append((int(child), {**path, f: (*own, share * ratio)}))


def shapley_matrix(leaves: Sequence[Leaf], x: np.ndarray, scale: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Per-row attributions (rows x features) and the base value, times ``scale``.

    With the features in a set known, a leaf is reached with the product of
    ``follows`` (0 or 1) of the known and ``share`` of the other features on its path.  The
    Shapley value of a product is the integral over t in [0, 1] of
    ``(follows - share)`` of the feature times ``t follows + (1 - t) share`` of all others, a
    polynomial that Gauss-Legendre points integrate exactly.
    """
    phi, base = np.zeros(x.shape, dtype=float), 0.0
    for leaf in leaves:
        base += leaf.value * leaf.share.prod()
        n = len(leaf.features)
        if not n:
            continue
        own = x[:, leaf.features]
        follows = ((own > leaf.low) & (own <= leaf.high)).astype(float)
        points, weights = np.polynomial.legendre.leggauss((n + 1) // 2)
        others = np.zeros_like(follows)
        for t, weight in zip((points + 1) / 2, weights / 2):
            mixed = t * follows + (1 - t) * leaf.share
            before = np.cumprod(np.column_stack([np.ones(len(x)), mixed[:, :-1]]), axis=1)
            after = np.cumprod(np.column_stack([np.ones(len(x)), mixed[:, :0:-1]]), axis=1)[:, ::-1]
            others += weight * before * after
        phi[:, leaf.features] += leaf.value * (follows - leaf.share) * others
    return scale * phi, np.full(len(x), scale * base)


def attributions(
    df: DataFrame,
    trees: list[Tree],
    features: Sequence[str],
    key: str = "customer_id",
) -> DataFrame:
    """Long table ``(key, feature, attribution, base_log_odds, log_odds)``.

    ``base_log_odds`` plus the row's attributions equals its ``log_odds``.
    """
    spark = df.sparkSession
    # Plain arrays travel in the broadcast; tree objects are rebuilt on executors.
    shipped = spark.sparkContext.broadcast([vars(t) for t in trees])
    feats = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaves = [leaf for t in shipped.value for leaf in leaves_of(Tree(**t))]
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            phi, base = shapley_matrix(leaves, x)
            full = base + phi.sum(axis=1)
            parts = []
            for j, f in enumerate(feats):
                parts.append(
                    pd.DataFrame(
                        {
                            key: pdf[key].to_numpy(),
                            "feature": f,
                            "attribution": phi[:, j],
                            "base_log_odds": base,
                            "log_odds": full,
                        }
                    )
                )
            yield pd.concat(parts, ignore_index=True)

    schema = T.StructType(
        [
            T.StructField(key, df.schema[key].dataType),
            T.StructField("feature", T.StringType()),
            T.StructField("attribution", T.DoubleType()),
            T.StructField("base_log_odds", T.DoubleType()),
            T.StructField("log_odds", T.DoubleType()),
        ]
    )
    return df.select(key, *feats).mapInPandas(run, schema)
