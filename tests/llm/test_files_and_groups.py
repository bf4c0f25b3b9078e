"""Packing, token files, near-duplicate groups and spot fingerprints: round trips and brute force."""

import random
from collections import defaultdict
from hashlib import sha256
from struct import unpack

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from edgewatch.llm import packing, simhash, spots, token_files, tokens
from edgewatch.session import new_run_dir

from .rows import documents, odd_texts, prose

ODD = ["a  b", "\n\nab", "x\n y", "x \ny", "a\tb c", "it's don't 12 345 é", "ΣΑΣ İstanbul ß ﬁ", "é a ́b", "日本 語。 ok", "a   c ", "the...,, end.", "\x1c a \x1cb", "a.b c.' d.", " lead"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return tokens.vocabulary_text(None, request.param)


def library_ids(vocabulary, text):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_give_the_library_s_ids(vocabulary):
    encoder = tokens.TextEncoder(vocabulary)
    for text in [*ODD, *(t or "" for t in odd_texts())] * 2:
        ids = encoder.encode(text)
        assert list(unpack(f"<{len(ids) // 4}I", ids)) == library_ids(vocabulary, text), text


def test_balanced_windows_are_nearly_equal():
    draw = random.Random(0)
    sizes = [draw.randint(1, 2000) for _ in range(600)]
    windows = packing.balanced_windows(sizes, 40)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(600)) and max(sums) - min(sums) < 20
    assert packing.balanced_windows([5], 3) == [[0], [], []]


@pytest.mark.parametrize("windows", [1, 3, 64])
def test_packing_keeps_every_id_once_without_padding(spark, windows):
    texts = ODD + odd_texts() + [prose(5, 400)] * 3
    vocabulary = tokens.vocabulary_text(None, "word_bpe_49k.json")
    pieces = packing.pack(documents(spark, texts), length=256, windows=windows).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p["doc_id"]].append((p["start"], p["ids"], p["doc_tokens"]))
        by_sequence[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    for i, text in enumerate(texts):
        ids = b"".join(x for _, x, _ in sorted(by_document[i * 3 - 4]))
        assert list(unpack(f"<{len(ids) // 4}I", ids)) == [*library_ids(vocabulary, text), 1]
        assert {n for _, _, n in by_document[i * 3 - 4]} == {len(ids) // 4}
    for places in by_sequence.values():
        places.sort()
        length = sum(n for _, n in places)
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and 0 < length <= 256 and length.bit_count() == 1
    assert not packing.pack(documents(spark, texts).limit(0)).count()


def test_token_files_come_back_in_order(spark):
    texts = ODD + odd_texts()
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, texts), path)
    vocabulary, start = tokens.vocabulary_text(None, "byte_bpe_50k.json"), 0
    rows = {r["doc_id"]: r for r in token_files.read_tokens(spark, path).collect()}
    for i, text in enumerate(texts):
        row, ids = rows.pop(i * 3 - 4), [*library_ids(vocabulary, text), 0]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        start += len(ids)
    assert not rows
    assert token_files.read_tokens(spark, path).where("doc_id = 2").count() == 1
    empty = new_run_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, texts).limit(0), empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def slow_fingerprint(text):
    parts = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    hashes = [xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(max(1, len(parts) - 2))] if parts else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, distance):
    """Union by comparing all pairs."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_groups_equal_comparing_all_pairs(spark):
    texts = odd_texts() + [prose(3, 91)[:-4] + x for x in "abcdefgh"] + [prose(3, 91)] * 4
    got = {r["doc_id"]: r for r in simhash.near_groups(documents(spark, texts)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [got[i * 3 - 4]["fp"] % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i * 3 - 4]["component_id"] for i in range(len(texts))] == [r * 3 - 4 for r in roots(prints, 2)]
    assert simhash.near_groups(documents(spark, texts).limit(0)).count() == 0


def test_codeword_keys_meet_for_every_two_flips():
    draw = random.Random(2)
    for _ in range(12):
        value = draw.getrandbits(64)
        others = [value ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i + 1)]
        own, theirs = (simhash.codeword_keys(np.array(v, "u8").view("i8")) for v in ([value], others))
        visits = set(own[own >= 0].tolist())
        assert all(visits & set(keys[:, 0].tolist()) for keys in theirs)


@pytest.mark.parametrize("crowded", [64, 2])
def test_links_connect_crowds_and_chains(spark, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw, values = random.Random(3), set()
    for _ in range(20):
        value = draw.getrandbits(64)
        for _ in range(30):  # chains of neighbours, some with gaps
            values.add(value)
            for _ in range(draw.choice((1, 2, 2, 3))):
                value ^= 1 << draw.randrange(64)
    values = sorted(v - (v >> 63 << 64) for v in values)
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    for distance in (2, 1):
        found = simhash.connected(simhash.links(table, distance), new_run_dir(spark, "links"))
        named = dict(map(tuple, found.collect()))
        assert [named.get(v, v) for v in values] == [values[r] for r in roots([v % (1 << 64) for v in values], distance)]


def test_spot_fingerprints_of_documents_and_their_edits(spark):
    texts = odd_texts()
    got = {r["doc_id"]: r for r in spots.compare_with_next(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following, row = text or "", texts[i - 1] or "", got[i * 3 - 4]
        third = len(text) // 3
        edit = text[: len(text) - third] + following[:third]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edit.encode()).hexdigest())
        assert (row["fingerprint"], row["edited_fingerprint"]) == (spots.spots(text), spots.spots(edit))
        assert row["near_next"] == spots.likeness(spots.spots(text), spots.spots(following)) and 0 <= row["near_edited"] <= 1
    assert spots.compare_with_next(documents(spark, texts).limit(0)).count() == 0
    alone = spots.compare_with_next(documents(spark, ["of a lonely text"])).collect()
    assert len(alone) == 1 and alone[0]["near_next"] == 1


def test_edited_texts_without_common_words_stay_alike():
    draw = random.Random(6)
    table = " ".join(f"x{draw.randrange(10**6)}" for _ in range(56))
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(90))
    following = "the end of a story and the start of another one " * 9
    # Of the six words, an edit leaves two pairs of five and adds three.
    for text, least in ((table, 0.3), (chinese, 0.3), ("one two three four five six", 0.25)):
        for edit in (spots.edited(text, following), "the new " + text, text + " more"):
            assert spots.likeness(spots.spots(text), spots.spots(edit)) >= least, (text, edit)
        assert spots.likeness(spots.spots(text), spots.spots(following)) == 0
