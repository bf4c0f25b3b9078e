"""Training, validation and test splits per experiment (one recorded B, A, C, D set of batches).

VAL holds out the last attack minutes of the known attack (B) and the last quiet minutes of the
background (A). TRAIN is what remains of A and B, optionally plus the first minutes of the flash
crowd (C) relabelled benign. TEST is all of C, so C minutes added to TRAIN also stay in TEST;
pass ``exclude_c_head_from_test=True`` to drop them from TEST instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import STORE_COLUMNS

SPLITS = ["ALL", "TRAIN", "VAL", "TEST"]


def require_columns(df: DataFrame, cols) -> DataFrame:
    """Fail early, naming what is missing, when a required column is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def class_tail(store: DataFrame, k: int = 4) -> DataFrame:
    """Per experiment: the ``k`` latest label-1 minutes of B (``pos``) and the ``k`` latest label-0
    minutes of A (``neg``); all when fewer. A top-k per group, planned as a group limit."""
    part = (
        F.when((F.col("scenario") == "B") & (F.col("label") == 1), "pos")
        .when((F.col("scenario") == "A") & (F.col("label") == 0), "neg")
    )
    cand = store.withColumn("part", part).where(F.col("part").isNotNull())
    latest = Window.partitionBy("experiment_id", "part").orderBy(F.desc("ts_min_utc"))
    return cand.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= k).select(
        "part", *STORE_COLUMNS
    )


def benign_head(store: DataFrame, n: int = 0) -> DataFrame:
    """Per experiment: the first ``n`` minutes of C with label forced to 0 (none when n <= 0)."""
    c = store.where(F.col("scenario") == "C")
    if n <= 0:
        return c.where(F.lit(False)).select(*STORE_COLUMNS)
    first = Window.partitionBy("experiment_id").orderBy("ts_min_utc")
    head = c.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n)
    return head.withColumn("label", F.lit(0).cast("int")).select(*STORE_COLUMNS)


def train_pool(store: DataFrame, held_out: DataFrame) -> DataFrame:
    """What remains of A and B after removing the held-out rows.

    Where a scenario of an experiment has held-out rows, keep the rows that occur exactly once in
    that scenario's rows plus the held-out rows (whole rows compared): every held-out row goes,
    and so does every copy of a row repeated within the batch. Where it has none, keep it whole.
    """
    x = store.where(F.col("scenario").isin("A", "B")).select(*STORE_COLUMNS)
    h = held_out.select(*STORE_COLUMNS)
    has_h = h.select("experiment_id", "scenario").distinct()
    untouched = x.join(has_h, ["experiment_id", "scenario"], "left_anti")
    touched = x.join(has_h, ["experiment_id", "scenario"], "left_semi")
    once = (
        touched.unionByName(h)
        .groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 1)
        .select(*STORE_COLUMNS)
    )
    return once.unionByName(untouched)


def training_dataset(store: DataFrame, val_k: int = 4, c_head: int = 0,
                     exclude_c_head_from_test: bool = False) -> DataFrame:
    """TRAIN, VAL and TEST rows per experiment with a ``split`` column (a row may be in several)."""
    require_columns(store, ["label", "ts_min_utc"])
    val = class_tail(store, val_k).drop("part")
    head = benign_head(store, c_head)
    train = train_pool(store, val).unionByName(head)
    test = store.where(F.col("scenario") == "C").select(*STORE_COLUMNS)
    if exclude_c_head_from_test and c_head > 0:
        test = test.join(head.select("batch_key", "ts_min_utc"), ["batch_key", "ts_min_utc"], "left_anti")
    return (
        train.withColumn("split", F.lit("TRAIN"))
        .unionByName(val.withColumn("split", F.lit("VAL")))
        .unionByName(test.withColumn("split", F.lit("TEST")))
        .select("split", *STORE_COLUMNS)
    )


def dataset_all(store: DataFrame) -> DataFrame:
    """The experiment rows the splits are drawn from: scenarios A, B and C, copies kept."""
    return store.where(F.col("scenario").isin("A", "B", "C")).select(*STORE_COLUMNS)


def split_stats(store: DataFrame, dataset: DataFrame) -> DataFrame:
    """Rows and per-label counts per experiment for ALL, TRAIN, VAL and TEST (zeros when empty)."""
    rows = dataset_all(store).select("experiment_id", F.lit("ALL").alias("split"), "label").unionByName(
        dataset.select("experiment_id", "split", "label")
    )
    counts = rows.groupBy("experiment_id", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0).alias("n_label0"),
        F.count_if(F.col("label") == 1).alias("n_label1"),
    )
    grid = store.select("experiment_id").distinct().select(
        "experiment_id", F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split")
    )
    return grid.join(counts, ["experiment_id", "split"], "left").select(
        "experiment_id", "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "n_label0", "n_label1")],
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, duplicates kept; a column missing from a batch is null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
