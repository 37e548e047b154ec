"""Random forests trained per group and scored in Spark SQL.

Training: rows are grouped by (group key, block of trees) and each group
grows its trees with :func:`grow_tree` inside ``applyInPandas``. Trees are
independent given their seed, so the 200 trees of one area spread over
several tasks. Each tree is stored as flat node arrays (split feature, split
threshold, left child, right child, class distribution), one row per tree,
which makes the model an ordinary table that can be written and reloaded.

Scoring: test rows join their group's trees, and the walk from the root to a
leaf is an ``aggregate`` over the node arrays, evaluated in the JVM; the
class distributions of the leaves are averaged per row with a grouped mean.

The grower is CART with Gini impurity: bootstrap samples, per-class weights,
``max_features`` candidate features per split (drawn without replacement;
more are tried while no candidate separates the rows), unlimited depth, and
leaves that are pure or cannot be split further.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.operators.grouped import spread_by_hash, training_partitions

TREE_SCHEMA = (
    "postalcode string, tree int, depth int, feature array<int>, threshold array<double>, "
    "left array<int>, right array<int>, value array<array<double>>"
)
TREE_COLUMNS = ["postalcode", "tree", "depth", "feature", "threshold", "left", "right", "value"]


def _best_split(x: np.ndarray, y: np.ndarray, w: np.ndarray, n_classes: int):
    """Best Gini split of one feature: (impurity decrease proxy, threshold) or None."""
    order = np.argsort(x, kind="stable")
    xs, ys, ws = x[order], y[order], w[order]
    onehot = np.zeros((len(xs), n_classes))
    onehot[np.arange(len(xs)), ys] = ws
    left = np.cumsum(onehot, axis=0)[:-1]
    total = left[-1] + onehot[-1] if len(xs) > 1 else onehot.sum(axis=0)
    right = total - left
    valid = xs[1:] > xs[:-1]
    if not valid.any():
        return None
    wl = left.sum(axis=1)
    wr = right.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gl = wl - (left**2).sum(axis=1) / wl
        gr = wr - (right**2).sum(axis=1) / wr
    score = np.where(valid & (wl > 0) & (wr > 0), gl + gr, np.inf)
    i = int(np.argmin(score))
    if not np.isfinite(score[i]):
        return None
    threshold = (xs[i] + xs[i + 1]) / 2.0
    if threshold >= xs[i + 1]:
        threshold = xs[i]
    return float(score[i]), float(threshold)


def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, n_classes: int, max_features: int, rng) -> dict:
    """Grow one tree on weighted rows; return its node arrays (node 0 is the root)."""
    feature, threshold, left, right, value = [], [], [], [], []
    depth = 0
    stack = [(np.arange(len(y)), 0)]
    # Nodes are numbered in creation order; children get their index when pushed.
    feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1), value.append(None)
    slots = [0]
    while stack:
        idx, d = stack.pop()
        node = slots.pop()
        depth = max(depth, d)
        counts = np.bincount(y[idx], weights=w[idx], minlength=n_classes)
        tot = counts.sum()
        value[node] = (counts / tot).tolist() if tot > 0 else [1.0 / n_classes] * n_classes
        if len(idx) < 2 or np.count_nonzero(counts) <= 1:
            continue
        best = None
        tried = 0
        for f in rng.permutation(x.shape[1]):
            if tried >= max_features and best is not None:
                break
            tried += 1
            s = _best_split(x[idx, f], y[idx], w[idx], n_classes)
            if s is not None and (best is None or s[0] < best[0]):
                best = (s[0], s[1], int(f))
        if best is None:  # no feature tells the rows apart
            continue
        _, thr, f = best
        go_left = x[idx, f] <= thr
        li, ri = idx[go_left], idx[~go_left]
        feature[node], threshold[node] = f, thr
        for child_rows in (li, ri):
            feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1), value.append(None)
            child = len(feature) - 1
            if child_rows is li:
                left[node] = child
            else:
                right[node] = child
            stack.append((child_rows, d + 1))
            slots.append(child)
    return {"depth": depth, "feature": feature, "threshold": threshold, "left": left, "right": right, "value": value}


def tree_seed(seed: int, group: str, tree: int) -> int:
    """A reproducible seed per (group, tree), independent of how trees are spread over tasks."""
    h = 1469598103934665603
    for ch in f"{seed}|{group}|{tree}".encode():
        h = ((h ^ ch) * 1099511628211) % (1 << 64)
    return h % (1 << 32)


def forest_trainer(features: list[str], label: str, n_trees: int, blocks: int, seed: int, max_features: int):
    """The grouped function for ``applyInPandas``: rows of one (group, block) in, that block's trees out.

    Rows carry ``postalcode``, ``block``, ``class_index`` (0-based position of
    the label among the group's sorted classes), ``n_classes``, ``weight`` (class
    weight) and the features.
    """

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=TREE_COLUMNS)
        group = str(pdf["postalcode"].iloc[0])
        block = int(pdf["block"].iloc[0])
        n_classes = int(pdf["n_classes"].iloc[0])
        pdf = pdf.sort_values("date", kind="stable")
        x = pdf[features].to_numpy(dtype="float64")
        y = pdf["class_index"].to_numpy(dtype="int64")
        cw = pdf["weight"].to_numpy(dtype="float64")
        out = []
        for t in range(block, n_trees, blocks):
            rng = np.random.default_rng(tree_seed(seed, group, t))
            draws = np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)).astype("float64")
            keep = draws > 0
            tree = grow_tree(x[keep], y[keep], (cw * draws)[keep], n_classes, max_features, rng)
            out.append({"postalcode": group, "tree": t, **tree})
        return pd.DataFrame(out, columns=TREE_COLUMNS)

    return train


def train_forests(
    rows: DataFrame,
    features: list[str],
    n_trees: int = 200,
    seed: int = 42,
    max_features: int = 2,
    blocks: int = 8,
) -> DataFrame:
    """One row per (postalcode, tree) with the tree's node arrays.

    ``rows`` must carry postalcode, date, class_index, n_classes, weight and the features.
    """
    trainer = forest_trainer(features, "class_index", n_trees, blocks, seed, max_features)
    # Each row is copied once per block of trees, so an area's trees grow in parallel tasks.
    spread = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = spread_by_hash(spread, ["postalcode", "block"], training_partitions(rows, per_core=4))
    return spread.groupBy("postalcode", "block").applyInPandas(trainer, TREE_SCHEMA)


def leaf_distribution(trees_row: str, features: Column) -> Column:
    """Class distribution of the leaf reached by a feature array in the tree of struct column ``trees_row``."""
    t = F.col(trees_row)

    def step(node: Column, _i: Column) -> Column:
        f = t["feature"][node]
        return F.when(f < 0, node).when(features[f] <= t["threshold"][node], t["left"][node]).otherwise(t["right"][node])

    leaf = F.aggregate(F.sequence(F.lit(0), t["depth"]), F.lit(0), step)
    return t["value"][leaf]


def score_forests(rows: DataFrame, trees: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Mean class distribution over a group's trees for every row: keys plus ``proba`` (array by class index)."""
    x = rows.select(*keys, F.array(*[F.col(f).cast("double") for f in features]).alias("_x"))
    packed = trees.select("postalcode", F.struct("depth", "feature", "threshold", "left", "right", "value").alias("_t"))
    per_tree = x.join(packed, "postalcode").select(*keys, F.posexplode(leaf_distribution("_t", F.col("_x"))).alias("ci", "p"))
    means = per_tree.groupBy(*keys, "ci").agg(F.avg("p").alias("p"))
    return means.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ci", "p"))), lambda s: s["p"]).alias("proba")
    )
