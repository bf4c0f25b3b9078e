"""Stream sources, sinks and the completion of bounded runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATENESS = "1 hour"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` as they land: ``<name>.parquet`` may be one file or a folder
    of part files, and further files beside it may continue its name."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path}*")


def folder_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)


def run_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
             once: bool = True, interval: str = "60 seconds", partition_by=(), options=None) -> StreamingQuery:
    """Start a checkpointed file sink. ``once`` processes what is available and stops (a bounded
    run); otherwise it triggers every ``interval``."""
    w = df.writeStream.format(fmt).outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def since_watermark(events: DataFrame, ts: str = "ts", slack: str = "10 minutes") -> DataFrame:
    """The events that can belong to windows a stream over ``events`` still holds open."""
    latest = events.agg(F.max(ts)).first()[0]
    return events.where(F.col(ts) >= F.date_trunc("minute", F.lit(latest)) - F.expr(f"INTERVAL {LATENESS}") - F.expr(f"INTERVAL {slack}"))


def reached_watermark(spark: SparkSession, checkpoint: str) -> Column:
    """The watermark of the last micro-batch that a checkpointed stream ran: windows that end by then are closed,
    and later events for them were dropped."""
    reached = F.get_json_object("value", "$.batchWatermarkMs").cast("long")
    last = spark.read.text(f"{checkpoint}/offsets").agg(F.max(reached)).first()[0]
    return F.timestamp_millis(F.lit(last or 0))


def with_open_windows(closed: DataFrame, recent: DataFrame, keys: list[str]) -> DataFrame:
    """What a bounded run has written, with the windows that wait for later events as they stand now.

    The stream keeps those windows in its state, so events that land before the next run still count.
    ``recent`` has the same aggregate over the events since the watermark, of windows that are still open."""
    return closed.unionByName(recent.join(closed.select(*keys), keys, "left_anti"))
