"""Repeated passages against a dictionary of all windows."""

import random

import pytest

from edgewatch.llm import repeats

from .rows import documents, odd_texts, prose


def expected(texts, length=100):
    first, out = {}, []
    for i, text in enumerate((t or "").encode() for t in texts):
        covered = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first.setdefault(text[at : at + length], (i, at)) != (i, at):
                covered[at : at + length] = b"\x01" * length
        out.append((sum(covered), bytes(c for c, gone in zip(text, covered) if not gone)))
    return out


@pytest.mark.parametrize("crowded", [2_000, 3])
def test_later_copies_go_and_first_ones_stay(spark, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    draw, passage = random.Random(4), prose(70, 60)
    texts = odd_texts() + ["a" * 350, "ab" * 120, passage[:100], passage[:99], passage[1:101]]
    texts += [prose(100 + i, 20) + passage[draw.randrange(60) : -draw.randrange(1, 60)] + prose(200 + i, 20) for i in range(12)] + [prose(20, 300)] * 3
    texts += [prose(20, 300)[:500] + "X" + prose(20, 300)[500:]]
    got = {r["doc_id"]: r for r in repeats.repeated_passages(documents(spark, texts)).collect()}
    for i, (removed, kept) in enumerate(expected(texts)):
        row = got.pop(i * 3 - 4)
        assert (sum(c["end"] - c["start"] for c in row["cuts"]), bytes(row["kept"])) == (removed, kept), (i, texts[i] and texts[i][:50])
        assert all(a["end"] < b["start"] for a, b in zip(row["cuts"], row["cuts"][1:]))
    assert not got
    assert repeats.repeated_passages(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 3, 5, 6])
@pytest.mark.parametrize("overlap", [50, 130])
def test_a_short_copy_inside_a_long_one_leaves_it_whole(spark, seed, overlap):
    passage = prose(1000 + seed, 400)[:1200]
    texts = [passage[:600] + prose(2000 + seed, 40), prose(3000 + seed, 40) + passage[600 - overlap :], passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.repeated_passages(docs).collect()}
    assert got == {i: kept for i, (_, kept) in enumerate(expected(texts))}
