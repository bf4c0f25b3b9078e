"""edgewatch: CDN access logs to per-minute traffic features, flood detectors and their evaluation, on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function (composable with ``df.transform``);
``edgewatch.plans`` wires them into jobs that read a folder of tables, and ``edgewatch.streaming``
runs the continuous variants with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
