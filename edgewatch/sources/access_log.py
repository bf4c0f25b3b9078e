"""Raw access-log lines to request rows (per-file headers, positional fallback, quarantine).

Input is a line table ``(object_key, line_no, line)`` with ``line`` the raw bytes of one text line
of a decompressed log file. A ``#Fields:`` line names the tab-separated columns of the data lines
that follow it in the same file, until the next ``#Fields:`` line.

Plan shape: header lines are a tiny fraction of the log (one or two per file), so they are turned
into *sections* ``[header_line, next_header_line)`` with a window over the header rows only.
Data lines then find their section with an equi-join on ``object_key`` plus a line-number range.
The data side is never sorted or windowed by file, so a single huge file does not land in one
task: with a small section table the join is a broadcast hash join, and with a large one AQE's
skew-join splitting applies to the (outer) data side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import decode_utf8, split_ws
from ..functions.timeparse import log_instant, minute_floor

# Field names a request needs, with the position each one has in a line without a usable header
# (the standard access-log order). time-taken has no fallback position.
FALLBACK_POSITIONS = {"date": 0, "time": 1, "c-ip": 4, "cs-uri-stem": 7, "sc-status": 8}
NEEDED_FIELDS = ["date", "time", "c-ip", "cs-uri-stem", "sc-status", "time-taken"]

REQUEST_COLUMNS = [
    "object_key", "line_no", "site_id", "ts", "ts_min_utc",
    "c_ip", "cs_uri_stem", "sc_status", "time_taken",
]


def _col_name(field: str) -> str:
    return "f_" + field.replace("-", "_")


def site_of_key(key):
    """The site id of a log object key: its file name up to the first '.'."""
    return F.substring_index(F.substring_index(key, "/", -1), ".", 1)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all gzip files under ``folder`` as ``(object_key, line_no, line)``: the file's path in the
    folder, the number of the line from 1, and its raw bytes. A gzip file can't be split, so one task
    reads each from its first line to its last and numbers them on the way."""
    root = urlsplit(folder).path.rstrip("/") + "/"
    key = F.element_at(F.split(F.url_decode("_metadata.file_path"), f"^.*?{re.escape(root)}"), -1)
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz").text(folder)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, seen = None, 0
        for batch in batches:
            runs, numbers, at = pc.run_end_encode(batch.column("object_key")), [], 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if name != file:
                    file, seen = name, 0
                numbers.append(np.arange(seen + 1, seen + 1 + end - at))
                seen, at = seen + end - at, end
            if numbers:
                yield pa.record_batch([batch.column("object_key"), pa.array(np.concatenate(numbers)), batch.column("line")], ["object_key", "line_no", "line"])

    return files.select(key.alias("object_key"), F.col("value").cast("binary").alias("line")).mapInArrow(
        numbered, "object_key string, line_no long, line binary")


def decoded_lines(log_lines: DataFrame) -> DataFrame:
    return log_lines.select(
        "object_key", "line_no", decode_utf8(F.col("line")).alias("text")
    )


def header_sections(decoded: DataFrame) -> DataFrame:
    """One row per ``#Fields:`` line: the line range it governs and the last position of each
    needed field name (0 when absent). Empty headers are no header at all."""
    headers = decoded.where(F.col("text").startswith("#Fields:")).select(
        "object_key",
        F.col("line_no").alias("hdr_line"),
        split_ws(F.substring("text", 9, 1 << 30)).alias("names"),
    )
    nxt = Window.partitionBy("object_key").orderBy("hdr_line")
    n = F.size("names")
    cols = [
        "object_key", "hdr_line",
        F.lead("hdr_line").over(nxt).alias("next_hdr"),
        n.alias("n_names"),
    ]
    for field in NEEDED_FIELDS:
        # position counted from the end -> 1-based index of the LAST occurrence
        from_end = F.array_position(F.reverse("names"), F.lit(field))
        cols.append(F.when(from_end > 0, n - from_end + 1).otherwise(0).alias("ix_" + _col_name(field)))
    return headers.select(*cols)


def compute_once(df: DataFrame, *cols) -> DataFrame:
    """Project ``cols`` so each is evaluated once per row.

    Filters written after a projection are normally pushed below it with the projected
    expressions inlined, which re-runs costly text work (splitting a long line, regexes) once per
    reference. Emitting the row through a one-element generator keeps later filters above it.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def parsed_lines(log_lines: DataFrame) -> DataFrame:
    """Every data line (not empty, not '#') with its fields resolved and an outcome:
    ``ok`` (a request), ``too_few_fields`` or ``bad_time``."""
    data = decoded_lines(log_lines).where((F.col("text") != "") & ~F.col("text").startswith("#"))
    sections = header_sections(decoded_lines(log_lines))
    d, s = data.alias("d"), sections.alias("s")
    joined = d.join(
        s,
        (F.col("d.object_key") == F.col("s.object_key"))
        & (F.col("d.line_no") > F.col("s.hdr_line"))
        & (F.col("s.next_hdr").isNull() | (F.col("d.line_no") < F.col("s.next_hdr"))),
        "left",
    ).select("d.*", *[F.col("s." + c) for c in sections.columns if c != "object_key"])

    split_up = compute_once(
        joined,
        *[F.col(c) for c in joined.columns],
        F.split(F.col("text"), "\t", -1).alias("fields"),
    )
    fields = F.col("fields")
    by_header = F.coalesce(F.col("n_names") > 0, F.lit(False)) & (F.size(fields) >= F.col("n_names"))
    picked = []
    for field in NEEDED_FIELDS:
        ix = F.col("ix_" + _col_name(field))
        named = F.when(ix > 0, F.get(fields, ix - 1))
        pos = FALLBACK_POSITIONS.get(field)
        fallback = F.get(fields, pos) if pos is not None else F.lit(None).cast("string")
        picked.append(F.when(by_header, named).otherwise(fallback).alias(_col_name(field)))
    resolved = compute_once(
        split_up,
        "object_key", "line_no", "text",
        (~by_header & (F.size(fields) < 2)).alias("too_short"),
        *picked,
    )
    ts = log_instant(F.col("f_date"), F.col("f_time"))
    outcome = (
        F.when(F.col("too_short"), "too_few_fields")
        .when(F.col("ts").isNull(), "bad_time")
        .otherwise("ok")
    )
    timed = compute_once(resolved, *[F.col(c) for c in resolved.columns], ts.alias("ts"))
    return timed.select(
        "object_key",
        "line_no",
        "text",
        site_of_key(F.col("object_key")).alias("site_id"),
        "ts",
        F.col("f_c_ip").alias("c_ip"),
        F.col("f_cs_uri_stem").alias("cs_uri_stem"),
        F.col("f_sc_status").alias("sc_status"),
        F.col("f_time_taken").alias("time_taken"),
        outcome.alias("outcome"),
    )


def access_log_requests(log_lines: DataFrame) -> DataFrame:
    """One request row per readable data line; values stay verbatim, repeated lines stay."""
    return parsed_lines(log_lines).where(F.col("outcome") == "ok").select(
        "object_key", "line_no", "site_id", "ts",
        minute_floor(F.col("ts")).alias("ts_min_utc"),
        "c_ip", "cs_uri_stem", "sc_status", "time_taken",
    )


def log_parse_quarantine(log_lines: DataFrame) -> DataFrame:
    """Data lines that yield no request, with the reason, so nothing is dropped silently."""
    return parsed_lines(log_lines).where(F.col("outcome") != "ok").select(
        "object_key", "line_no", F.col("outcome").alias("reason"), F.col("text").alias("line")
    )
