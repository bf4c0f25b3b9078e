"""One random forest over any number of rows, grown by all tasks together.

Copies are counted once, with features cut into bins. While a node has many sampled rows, each task counts its own share of
them and the sums decide the split. A node with few enough is sent to one task, which grows everything below it. Rows in
finished leaves cost nothing more, so the time follows the rows and not the depth of the deepest tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .forests import BINS, GROWN_TOGETHER, MAX_DEPTH, grow_trees, purity
from .models import assemble

#: Most rows that are scored together: their places in all trees then fit the processor's cache.
SCORED_TOGETHER = 500
#: How often a row is drawn, for each of 65,536 equally likely numbers: a Poisson distribution with mean 1.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])), (np.arange(65_536) + 0.5) / 65_536)


class SharedForest(Model, MLWritable):
    """A fitted forest that adds ``probability`` to rows with a ``features`` vector.

    The first ``trees`` nodes are the roots; ``feature``, ``value`` and ``child`` are those of ``forests.FOREST_SCHEMA``."""

    def __init__(self, trees: int, feature: np.ndarray, value: np.ndarray, child: np.ndarray):
        super().__init__()
        self.trees, self.feature, self.value, self.child = trees, feature, value, child

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, feature, value, child = self.trees, self.feature, self.value, self.child

        @F.pandas_udf("double")
        def attack(*columns: pd.Series) -> pd.Series:
            x = np.column_stack(columns)
            pieces = [x[i:i + SCORED_TOGETHER] for i in range(0, len(x), SCORED_TOGETHER)]
            return pd.Series(np.concatenate([attack_share(p, trees, feature, value, child) for p in pieces] or [np.zeros(0)]))

        x = vector_to_array("features")
        p = attack(*(x[i] for i in range(max(1, int(feature.max()) + 1))))
        return dataset.withColumn("probability", array_to_vector(F.array(1 - p, p)))

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def load(cls, path: str) -> SharedForest:
        spark = SparkSession.active()
        nodes = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("node")
        trees = DefaultParamsReader.loadMetadata(path, spark)["trees"]
        return cls(trees, *(nodes[c].to_numpy() for c in ("feature", "value", "child")))


class ForestWriter(MLWriter):
    def __init__(self, forest: SharedForest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        forest = self.forest
        DefaultParamsWriter.saveMetadata(forest, path, self.sparkSession, {"trees": forest.trees})
        nodes = pa.table({"node": np.arange(len(forest.feature)), "feature": forest.feature, "value": forest.value, "child": forest.child})
        self.sparkSession.createDataFrame(nodes).write.parquet(f"{path}/nodes")


def attack_share(x: np.ndarray, trees: int, feature: np.ndarray, value: np.ndarray, child: np.ndarray) -> np.ndarray:
    """P(attack) of the rows ``x``: the mean over all trees of the leaves that they reach."""
    row, at, total = np.tile(np.arange(len(x)), trees), np.repeat(np.arange(trees), len(x)), np.zeros(len(x))
    while len(at):
        tested = feature[at]
        inner = tested >= 0
        total += np.bincount(row[~inner], value[at[~inner]], len(x))
        row, at, tested = row[inner], at[inner], tested[inner]
        at = child[at] + (x[row, tested] > value[at])
    return total / trees


def cut_points(rows: DataFrame, size: int) -> list[np.ndarray]:
    """Where each of the ``size`` features may be split, as ``forests.cut_points`` has it, with approximate quantiles."""
    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in enumerate(matrix(batch, size).T):
                values = np.unique(column)[:BINS + 1]
                yield pa.record_batch({"feature": np.full(len(values), i), "value": values})

    few = rows.mapInArrow(lowest, "feature long, value double").groupBy("feature", "value").count().toPandas()
    shares = np.linspace(0, 1, BINS).tolist()
    quantiles = rows.agg(*(F.percentile_approx(F.col("features")[i], shares, 10_000) for i in range(size))).first()
    points = []
    for i in range(size):
        values = np.sort(few["value"][few["feature"] == i])
        values = values if len(values) <= BINS else np.unique(quantiles[i])
        points.append((values[1:] + values[:-1]) / 2)
    return points


def matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(-1, size)


def counted_cells(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """The different rows after binning (a byte for each feature), with their label and number of copies. The number of
    partitions depends on the rows alone, since samples are drawn partition by partition."""
    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, matrix(batch, len(cuts)).T)]).astype(np.uint8)
            yield pa.record_batch({"bins": pa.array(map(bytes, bins), pa.binary()), "label": batch["label"]})

    cells = materialize(rows.mapInArrow(binned, "bins binary, label int").groupBy("bins", "label").agg(F.count(F.lit(1)).alias("copies")))
    count = cells.count()
    parts = max(1, min(64, count // 2_000), count // GROWN_TOGETHER)
    return materialize(cells.repartition(parts, "bins", "label").sortWithinPartitions("bins", "label"))


def sampled_rows(cells: DataFrame, size: int, tree: np.ndarray, top: tuple[np.ndarray, ...], wanted: np.ndarray, seed: int,
                 use: Callable[..., dict], schema: str) -> DataFrame:
    """What ``use`` makes of the sampled rows that reach each of the nodes ``wanted``, partition by partition: it gets the
    node, the bins by feature, the labels and how often each row was drawn. ``top`` has the feature, cut and child of all
    nodes so far, ``tree`` their tree. A tree draws the same sample every time."""
    feature, cut, child = top
    trees, ends = np.unique(tree[wanted]), np.isin(np.arange(len(feature)), wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        rows, part = pa.Table.from_batches(batches), TaskContext.get().partitionId()
        bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8).reshape(-1, size).T.copy()
        label, copies = rows["label"].to_numpy().astype(np.uint8), rows["copies"].to_numpy()
        repeated = copies > 1
        for root in trees:
            rng = np.random.default_rng([seed, part, root])
            drawn = DRAWS[rng.integers(0, len(DRAWS), len(bins[0]), np.uint16)]
            drawn[repeated] = rng.poisson(copies[repeated])
            found, waiting = [], [(root, np.flatnonzero(drawn))]
            while waiting:
                node, on = waiting.pop()
                if feature[node] >= 0:
                    right = bins[feature[node]][on] > cut[node]
                    waiting += [(child[node], on[~right]), (child[node] + 1, on[right])]
                elif ends[node] and len(on):
                    found.append({"node": int(node), "part": part} | use(node, bins[:, on], label[on], drawn[on]))
            if found:
                yield pa.RecordBatch.from_pylist(found)

    return cells.mapInArrow(run, f"node long, part long, {schema}")


def counting(large: np.ndarray, picked: np.ndarray) -> Callable[..., dict]:
    """Counts a sample's rows in the nodes ``large``, by label and bin of the features that are ``picked`` for each."""
    def count(node: int, bins: np.ndarray, label: np.ndarray, drawn: np.ndarray) -> dict:
        tested = picked[np.searchsorted(large, node)]
        return {"sums": b"".join(np.bincount(bins[f] * 2 + label, drawn, BINS * 2).tobytes() for f in tested)}

    return count


def splitting(large: np.ndarray, picked: np.ndarray, weight: np.ndarray, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Finds a node's best split from what ``counting`` found in all partitions, and the sampled rows on both sides."""
    def split(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
        node = key[0].as_py()
        features = picked[np.searchsorted(large, node)]
        sums = sum(np.frombuffer(s) for s in counts["sums"].to_pylist()).reshape(len(features), BINS, 2).cumsum(1)
        left, total = sums * weight, sums[0, -1] * weight
        gains = purity(left) + purity(total - left) - purity(total)
        which, at = np.unravel_index(gains.argmax(), gains.shape)
        inner = gains[which, at] > 1e-9 * total.sum() and not last
        sides = [sums[which, at].sum(), (sums[0, -1] - sums[which, at]).sum()]
        return pa.table({"node": [node], "feature": pa.array([features[which] if inner else -1], pa.int32()), "cut": pa.array([at], pa.int32()),
                         "share": [total[1] / total.sum()], "rows": [sides]})

    return split


def fit_shared(train: DataFrame, features: Sequence[str], num_trees: int = 300, seed: int = 42) -> SharedForest:
    """A forest over all rows of ``train`` with balanced class weights, grown as ``forests.grow_trees`` does it."""
    rows = assemble(train.where("label IS NOT NULL"), features).select(vector_to_array("features").alias("features"), F.col("label").cast("int"))
    rows = materialize(rows)
    if rows.isEmpty():
        raise ValueError("no training rows")
    size, tried = len(features), int(np.ceil(np.sqrt(len(features))))
    cuts = cut_points(rows, size)
    cells = counted_cells(rows, cuts)
    sizes = {r.label: r.n for r in cells.groupBy("label").agg(F.sum("copies").alias("n")).collect()}
    if not sizes.keys() <= {0, 1}:
        raise ValueError(f"labels other than 0 and 1: {sorted(sizes)}")
    weight = np.array([sum(sizes.values()) / (2 * sizes.get(label, 1)) for label in (0, 1)])
    points = np.full((size, max(1, *map(len, cuts))), np.inf)
    for i, found in enumerate(cuts):
        points[i, :len(found)] = found

    # Nodes so far; the tree and depth of each. Nodes in ``large`` are split next, those in ``small`` are left to one task.
    feature, cut, child = np.full(num_trees, -1), np.zeros(num_trees, int), np.full(num_trees, -1)
    value, tree, depth = np.zeros(num_trees), np.arange(num_trees), 0
    depths, every = np.zeros(num_trees, int), np.arange(num_trees)
    large, small = (every, every[:0]) if sum(sizes.values()) > GROWN_TOGETHER else (every[:0], every)
    while len(large):
        picked = np.random.default_rng([seed, depth]).random((len(large), size)).argsort(1)[:, :tried]
        count, split = counting(large, picked), splitting(large, picked, weight, depth == MAX_DEPTH)
        counts = sampled_rows(cells, size, tree, (feature, cut, child), large, seed, count, "sums binary")
        found = counts.groupBy("node").applyInArrow(split, "node long, feature int, cut int, share double, rows array<double>").toArrow().sort_by("node")
        node, value[found["node"].to_numpy()] = found["node"].to_numpy(), found["share"].to_numpy()
        inner = found["feature"].to_numpy() >= 0
        node, start, depth = node[inner], len(feature), depth + 1
        feature[node], cut[node] = found["feature"].to_numpy()[inner], found["cut"].to_numpy()[inner]
        value[node], child[node] = points[feature[node], cut[node]], start + 2 * np.arange(len(node))
        new, reached = start + np.arange(2 * len(node)), np.array(found["rows"].to_pylist()).reshape(-1, 2)[inner].ravel()
        feature, cut, child = (np.append(a, np.full(len(new), b)) for a, b in ((feature, -1), (cut, 0), (child, -1)))
        value, tree, depths = np.append(value, np.zeros(len(new))), np.append(tree, np.repeat(tree[node], 2)), np.append(depths, np.full(len(new), depth))
        large, small = new[reached > GROWN_TOGETHER], np.append(small, new[reached <= GROWN_TOGETHER])

    def send(node: int, bins: np.ndarray, label: np.ndarray, drawn: np.ndarray) -> dict:
        return {"bins": bins.T.tobytes(), "label": label.tobytes(), "drawn": drawn.astype(np.int32).tobytes()}

    def grow(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        node, sent = key[0].as_py(), sent.sort_by("part")
        bins, label, drawn = (np.frombuffer(b"".join(sent[c].to_pylist()), t) for c, t in (("bins", np.uint8), ("label", np.uint8), ("drawn", np.int32)))
        label = label.astype(int)
        nodes = grow_trees(bins.reshape(-1, size).astype(int), points, label, weight[label], 1, np.random.default_rng([seed, node]),
                           drawn[None, :], int(depths[node]))[:3]
        return pa.table({"node": [node]} | {c: [v] for c, v in zip(("feature", "value", "child"), nodes)}).cast(pa.schema([
            ("node", pa.int64()), ("feature", pa.list_(pa.int32())), ("value", pa.list_(pa.float64())), ("child", pa.list_(pa.int32()))]))

    sent = sampled_rows(cells, size, tree, (feature, cut, child), small, seed, send, "bins binary, label binary, drawn binary")
    grown = sent.groupBy("node").applyInArrow(grow, "node long, feature array<int>, value array<double>, child array<int>").toArrow().sort_by("node")
    parts, length = [(feature, value, child)], len(feature)
    for node, *below in zip(grown["node"].to_pylist(), *(grown[c] for c in ("feature", "value", "child"))):
        f, v, c = (b.values.to_numpy() for b in below)
        c = np.where(c < 0, -1, c + length - 1)  # the root is there already
        feature[node], value[node], child[node] = f[0], v[0], c[0]
        parts.append((f[1:], v[1:], c[1:]))
        length += len(f) - 1
    return SharedForest(num_trees, *map(np.concatenate, zip(*parts)))
