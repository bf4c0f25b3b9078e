"""Random forests of many experiments at once, each kept as one row of a table.

An experiment usually has a few hundred training rows, for which a Spark job of its own is mostly overhead. So each task
here grows the forests of several experiments, all trees of a forest level by level. Experiments with more than
``MOST_ROWS`` training rows are for ``models.fit_forests``, which spreads each fit over the cluster. Both grow trees in the
same way: Poisson samples, class weights, sqrt feature sampling per node, Gini impurity, at most 64 bins a feature.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, new_run_dir
from ..sources import sinks
from .models import model_inputs, with_weights

#: Most training rows of an experiment whose forest one task grows.
MOST_ROWS = 20_000
#: Most rows that are scored together, and most sampled rows of the trees that grow together.
SCORED_TOGETHER, GROWN_TOGETHER = 5_000, 100_000
BINS, MAX_DEPTH = 64, 30

#: ``feature`` is -1 in a leaf. ``value`` is a leaf's share of attack weight, or else the highest value that goes to node
#: ``child``; higher ones go to the node after it.
FOREST_SCHEMA = ("experiment_id long, contents string, num_trees int, max_depth int, importances array<double>, "
                 "roots array<int>, feature array<int>, value array<double>, child array<int>")
ARROW_SCHEMA = pa.schema([
    ("experiment_id", pa.int64()), ("contents", pa.string()), ("num_trees", pa.int32()), ("max_depth", pa.int32()),
    ("importances", pa.list_(pa.float64())), ("roots", pa.list_(pa.int32())), ("feature", pa.list_(pa.int32())),
    ("value", pa.list_(pa.float64())), ("child", pa.list_(pa.int32()))])


def cut_points(x: np.ndarray) -> np.ndarray:
    """Where a feature may be split: between its values, or between quantiles if it has more than ``BINS`` values."""
    values = np.unique(x)
    if len(values) > BINS:
        values = np.unique(np.quantile(x, np.linspace(0, 1, BINS), method="inverted_cdf"))
    return (values[1:] + values[:-1]) / 2


def purity(weights: np.ndarray) -> np.ndarray:
    """Weight times (1 - Gini impurity), from the weights of both classes on the last axis."""
    quiet, attack = weights[..., 0], weights[..., 1]  # numpy's sum is slow over an axis of two
    return (quiet**2 + attack**2) / np.maximum(quiet + attack, 1e-300)


def grow_trees(bins: np.ndarray, cuts: np.ndarray, label: np.ndarray, weight: np.ndarray, trees: int, rng: np.random.Generator,
               drawn: np.ndarray | None = None, depth: int = 0):
    """Grows ``trees`` trees together. Returns their nodes (feature, value, child), the roots first, each tree's
    feature importances, and the depth of the deepest. ``drawn`` says how often each tree has each row, if that is
    known already; ``depth`` is that of the roots, if they are nodes of larger trees."""
    n_features, n_bins = bins.shape[1], cuts.shape[1] + 1
    tried = int(np.ceil(np.sqrt(n_features)))
    if drawn is None:
        drawn = rng.poisson(1.0, (trees, len(bins)))
        drawn[drawn.sum(1) == 0, 0] = 1
    node, row = np.nonzero(drawn)
    w, tree, start, levels = drawn[node, row] * weight[row], np.arange(trees), 0, []
    importances = np.zeros((trees, n_features))
    while len(tree):
        nodes = np.arange(len(tree))
        picked = rng.random((len(tree), n_features)).argsort(1)[:, :tried]
        cell = (node[:, None] * tried + np.arange(tried)) * n_bins + bins[row[:, None], picked[node]]
        sums = np.bincount((cell * 2 + label[row][:, None]).ravel(), np.repeat(w, tried), len(tree) * tried * n_bins * 2)
        left = sums.reshape(len(tree), tried, n_bins, 2).cumsum(2)
        total = left[:, :, -1:]
        gains = (purity(left) + purity(total - left) - purity(total)).reshape(len(tree), -1)
        best = gains.argmax(1)
        gain, (which, cut) = gains[nodes, best], np.divmod(best, n_bins)
        feature, total = picked[nodes, which], total[:, 0, 0]
        split = (gain > 1e-9 * total.sum(1)) & (depth + len(levels) < MAX_DEPTH)
        rank, start = np.cumsum(split) - 1, start + len(tree)
        levels.append((np.where(split, feature, -1), np.where(split, cuts[feature, np.minimum(cut, n_bins - 2)], total[:, 1] / total.sum(1)),
                       np.where(split, start + 2 * rank, -1)))
        np.add.at(importances, (tree[split], feature[split]), gain[split])
        on = split[node]
        node, row, w = node[on], row[on], w[on]
        node, tree = 2 * rank[node] + (bins[row, feature[node]] > cut[node]), np.repeat(tree[split], 2)
    return *map(np.concatenate, zip(*levels)), importances, len(levels) - 1


def grow_forest(x: np.ndarray, label: np.ndarray, weight: np.ndarray, num_trees: int, seed: int) -> dict:
    """A forest over the rows ``x``, whatever their order, as the columns of ``FOREST_SCHEMA``."""
    order, rng = np.lexsort((label, *x.T)), np.random.default_rng(seed)
    x, label, weight = x[order], label[order], weight[order]
    points = [cut_points(column) for column in x.T]
    bins = np.column_stack([np.searchsorted(cuts, column) for cuts, column in zip(points, x.T)])
    cuts = np.full((x.shape[1], max(1, *map(len, points))), np.inf)
    for i, found in enumerate(points):
        cuts[i, :len(found)] = found
    parts, roots, size, together = [], [], 0, max(1, GROWN_TOGETHER // len(x))
    for done in range(0, num_trees, together):
        trees = min(together, num_trees - done)
        feature, value, child, importances, depth = grow_trees(bins, cuts, label, weight, trees, rng)
        parts.append((feature, value, np.where(child < 0, -1, child + size), importances, [depth]))
        roots.extend(range(size, size + trees))
        size += len(feature)
    feature, value, child, importances, depth = map(np.concatenate, zip(*parts))
    importances = (importances / np.maximum(importances.sum(1, keepdims=True), 1e-300)).sum(0)
    return {"num_trees": num_trees, "max_depth": int(depth.max()), "importances": importances / max(importances.sum(), 1e-300),
            "roots": roots, "feature": feature, "value": value, "child": child}


def attack_share(x: np.ndarray, roots: np.ndarray, feature: np.ndarray, value: np.ndarray, child: np.ndarray) -> np.ndarray:
    """P(attack) of the rows ``x``: the mean over all trees of the leaves that they reach."""
    at, rows = np.tile(roots, (len(x), 1)), np.arange(len(x))[:, None]
    while (inner := feature[at] >= 0).any():
        at = np.where(inner, child[at] + (x[rows, feature[at]] > value[at]), at)
    return value[at].mean(1)


def matrix(rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([rows[f].to_numpy() for f in features])


def large_experiments(train: DataFrame) -> list[int]:
    """The experiments with too many training rows for one task."""
    sizes = train.where("experiment_id IS NOT NULL").groupBy("experiment_id").count()
    return [r.experiment_id for r in sizes.where(F.col("count") > MOST_ROWS).select("experiment_id").collect()]


def fit_table(train: DataFrame, features: Sequence[str], store: str, num_trees: int = 300, seed: int = 42) -> DataFrame:
    """One forest per experiment of ``train``, as rows of ``FOREST_SCHEMA``.

    The folder ``store`` keeps them with a hash of their training rows and settings, so only new or changed
    experiments are fitted."""
    spark, features = train.sparkSession, list(features)
    data = model_inputs(with_weights(train), features).select("experiment_id", F.col("label").cast("int"), "weight", *features)
    sums = [F.sum(F.xxhash64(F.lit(salt), "label", "weight", *features).cast("decimal(38,0)")).cast("string") for salt in (1, 2)]
    settings = F.lit(repr((features, num_trees, seed)))
    wanted = materialize(data.groupBy("experiment_id").agg(
        F.sha2(F.concat_ws(" ", settings, F.count(F.lit(1)), *sums), 256).alias("contents")))
    keys = ["experiment_id", "contents"]
    kept = lambda: spark.read.schema(FOREST_SCHEMA).parquet(*found) if (found := sinks.finished_folders(spark, f"{store}/tables/*")) else None
    known = kept()
    missing = wanted if known is None else materialize(wanted.join(known.select(*keys), keys, "left_anti"))

    def grow(rows: pa.Table) -> pa.Table:
        forest = grow_forest(matrix(rows, features), rows["label"].to_numpy(), rows["weight"].to_numpy(), num_trees, seed)
        return pa.table({k: [rows[k][0].as_py()] for k in keys} | {k: [v] for k, v in forest.items()}).cast(ARROW_SCHEMA)

    if count := missing.count():
        # Fitting takes long for few bytes, so the number of tasks follows the number of forests.
        tasks = min(count, max(4 * spark.sparkContext.defaultParallelism, count // 50))
        dealt = data.join(missing, "experiment_id").repartition(tasks, *keys)
        sinks.write_table(dealt.groupBy(*keys).applyInArrow(grow, FOREST_SCHEMA), f"{store}/tables/{uuid.uuid4().hex}")
    elif known is None:
        return spark.createDataFrame([], FOREST_SCHEMA)
    return kept().join(wanted, keys, "left_semi").dropDuplicates(keys)


def score_table(rows: DataFrame, forests: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with the ``score`` of their experiment's forest; those of experiments without one are left out.

    Copies are scored once. An experiment's rows are dealt to pieces of about ``SCORED_TOGETHER``. The scores are
    written to the shared folder and read back."""
    spark, features = rows.sparkSession, list(features)
    x = model_inputs(rows, features)
    distinct = x.groupBy(*x.columns).agg(F.count(F.lit(1)).alias("copies"))
    pieces = rows.groupBy("experiment_id").agg(F.ceil(F.count(F.lit(1)) / SCORED_TOGETHER).alias("pieces"))
    pieces = materialize(pieces.join(forests.select("experiment_id"), "experiment_id"))
    keys = ["experiment_id", "piece"]
    dealt = distinct.join(pieces, "experiment_id").withColumn("piece", F.pmod(F.xxhash64(*x.columns), "pieces")).drop("pieces")
    models = forests.join(pieces, "experiment_id").select(
        "experiment_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), "roots", "feature", "value", "child")

    def score(minutes: pa.Table, forest: pa.Table) -> pa.Table:
        nodes = [forest[c].chunk(0)[0].values.to_numpy() for c in ("roots", "feature", "value", "child")] if minutes.num_rows else None
        shares = attack_share(matrix(minutes, features), *nodes) if nodes else np.zeros(0)
        return minutes.append_column("score", pa.array(shares))

    schema = dealt.withColumn("score", F.lit(0.0)).schema
    scored = dealt.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInArrow(score, schema)
    every = scored.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return spark.read.parquet(sinks.write_table(every.select(*rows.columns, "score"), new_run_dir(spark, "forest_score")))
