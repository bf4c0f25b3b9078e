"""Writes documents as token ids to ORC files in document order, and reads them back.

ORC stores the ids run-length encoded in stripes that tasks read in parallel. Row indexes and a Bloom
filter on ``doc_id`` let a reader skip stripes and row groups without the documents it asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokens import encoder, vocabulary_text

_COLUMNS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def write_tokens(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0) -> None:
    """Encodes every text, appends ``end_id`` and writes the documents to ``path`` in ascending order of
    ``doc_id`` (null first; rows that share one in order of text). Null or empty text gives ``end_id``
    alone. ``vocabulary``: path of a ``tokenizers`` file, byte_bpe_50k.json in TOKENIZER_DIR by default."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary, "byte_bpe_50k.json"))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                doc_ids, texts = batch.slice(at, 500).columns
                encoded = [encode(t or "") + end for t in texts.to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.record_batch(
                    [doc_ids, pa.array(np.full(len(encoded), part, "i4")), pa.array(ends[:-1] + start), pa.array(np.diff(ends)), ids],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (in_order.mapInArrow(run, _COLUMNS).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .option("orc.create.index", True).option("orc.row.index.stride", 1000)
     .option("compression", "zstd").orc(path))


@F.arrow_udf(returnType=T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    raw, ends = memoryview(np.asarray(ids.values, "<i4")).cast("B"), ids.offsets.to_numpy()
    return pa.array([crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_tokens``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``. A filter on ``doc_id`` reads only the stripes that may hold it."""
    stored = spark.read.schema(_COLUMNS).orc(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    # one small row for each file, so the ids needn't be shuffled to meet them
    return stored.join(F.broadcast(starts), "part").select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
