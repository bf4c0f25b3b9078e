"""Score feature minutes as they arrive with a stored detector and emit action tiers."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.models import assemble
from ..operators.store import decision_of
from .common import run_sink, table_stream


def decision_stream(minutes: DataFrame, model: Model, features) -> DataFrame:
    scored = model.transform(assemble(minutes, features))
    p = vector_to_array("probability")[1]
    return scored.select("batch_key", "site_id", "ts_min_utc", p.alias("p_attack"), decision_of(p).alias("decision"))


def stream_decisions(spark: SparkSession, data_dir: str, out: str, model_path: str, features,
                     once: bool = True) -> DataFrame:
    model = DefaultParamsReader.loadParamsInstance(model_path, spark)
    minutes = table_stream(spark, data_dir, "feature_store")
    run_sink(decision_stream(minutes, model, features), f"{out}/decisions", f"{out}/_ck/decisions", once=once)
    return spark.read.parquet(f"{out}/decisions")


