"""Infilling against plain slicing, and piece ids against the library's own."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from edgewatch.llm import infill, pieces

from .rows import documents, odd_texts


def expected(doc_id, text, seed):
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, third, fourth = (int(drawn[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or third % 100 >= 90:
        return len(text), "plain", None, None, text
    first, second = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if fourth % 100 < 20:
        return len(text), "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed", [1, 2])
def test_middles_are_moved_and_put_back(spark, seed):
    texts = [*odd_texts(), "a <M> in it", "<S", "P>", "𝒳é<日>", "😀" * 9, *("aé日😀"[i % 4] * (i % 19) for i in range(60))]
    table = documents(spark, texts).unionByName(documents(spark, ["no id", None]).withColumn("doc_id", F.lit(None).cast("long")))
    rows = table.select("doc_id", "text", infill.fill_in_middle(F.col("doc_id"), F.col("text"), seed).alias("made"))
    rows = rows.select("*", infill.restored(F.col("made.output"), F.col("made.form")).alias("again")).collect()
    assert len(rows) == len(texts) + 2 and {r["made"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert tuple(row["made"]) == expected(row["doc_id"], row["text"] or "", seed) and row["again"] == (row["text"] or "")
    none = table.limit(0)
    assert none.select(infill.fill_in_middle(F.col("doc_id"), F.col("text"))).count() == 0


def test_characters_are_found_in_bytes():
    for seed in range(200):
        draw = random.Random(seed)
        text = "".join(draw.choice("aé日😀\x00") for _ in range(draw.randint(0, 40)))
        ends = np.cumsum([0, *(len(c.encode()) for c in text)])
        characters = infill.Characters(np.frombuffer(text.encode(), "u1"))
        assert characters.after(np.arange(len(text) + 1)).tolist() == ends.tolist()
        assert characters.before(ends).tolist() == list(range(len(text) + 1))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded(library, text):
    return np.array(library.encode(text, add_bos=True, add_eos=True), "<u4").tobytes()


def test_piece_ids_are_the_librarys(spark, library):
    texts = [*odd_texts(), "<s> </s> <0x0A> <unk>", "▁x ▁", " " * 50 + "a", "x" * 20_000, "ﬁ ½​﻿", "😀😀 日本"]
    table = documents(spark, texts)
    rows = table.select("text", pieces.piece_ids(F.col("text")).alias("got")).select("*", pieces.piece_text(F.col("got")).alias("again"))
    for row in rows.collect():
        assert row["got"] == encoded(library, row["text"] or "")
        assert row["again"] == library.decode(np.frombuffer(row["got"], "<u4").tolist())
    both = table.select("text", pieces.piece_round_trip(F.col("text")).alias("made")).select("text", "made.*")
    assert [tuple(r) for r in both.toDF("text", "got", "again").collect()] == [tuple(r) for r in rows.collect()]
    assert table.limit(0).select(pieces.piece_ids(F.col("text"))).count() == 0
    assert spark.sql("select cast(null as binary) ids").select(pieces.piece_text(F.col("ids")).alias("t")).first()["t"] is None


def test_piece_ids_of_random_characters(library):
    encoder = pieces.PieceEncoder(library.serialized_model_proto())
    tokens = [t.replace("▁", " ") for t in encoder.ids]
    for seed in range(3_000):
        draw = random.Random(seed)
        alphabet = ("ab \n▁", "  thereinaos", "-=_*/.", tokens, [chr(draw.randrange(32, 0xD000)) for _ in range(20)])[seed % 5]
        text = "".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40)))
        assert encoder.encode(text) == encoded(library, text), text
