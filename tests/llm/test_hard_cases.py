"""Texts and tables that once were too deep, too long or too many. All credentials are made up for the tests."""

import base64
import gzip
import random
import time

from edgewatch.llm import contamination, language, packing, secrets, spots

from .rows import documents, prose

_SECRET = "password=abcdefghijklmnop"


def test_deeply_nested_escapes_are_resolved_in_one_pass():
    deep = ["%" + "25" * 50_000 + "70assword%3Dabcdefghijklmnop", "%7" + "%3" * 30_000 + "0assword=abcdefghijklmnop",
            "\\u005c" + "u005c" * 20_000 + "n" + _SECRET, "\\" * 65_536 + "n" + _SECRET]
    start = time.monotonic()
    for text in deep:
        assert any(kind == "assign" and end == len(text) for kind, _, end, _ in secrets.find_secrets(text))
    assert time.monotonic() - start < 20
    text = "é %2570assword%253Dabcdefghijklmnop é"
    assert secrets.find_secrets(text) == [("assign", 2, 35, True)]


def test_encoded_data_over_the_border_of_a_part_is_found(monkeypatch):
    monkeypatch.setattr(secrets, "_PART", 50_000)
    draw = random.Random(1)
    noise = lambda size: " ".join(f"{draw.randrange(1 << 30)}." for _ in range(size)).encode()
    layers = [base64.b64encode(_SECRET.encode() + b" "), gzip.compress(draw.randbytes(30_000) + b" " + _SECRET.encode() + b" " + draw.randbytes(9_000))]
    for before in range(2_000, 5_200, 400):
        for layer in layers:
            data = noise(before) + b" " + layer + b" " + noise(9_000)
            assert "assign" in {f[0] for f in secrets.find_secrets(base64.b64encode(gzip.compress(data)).decode())}


def test_a_benchmark_in_many_blocks_gives_the_same_hits(spark):
    items = [prose(i, 12 + i % 9) for i in range(60)] + ["two words", None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    texts = [prose(900 + i, 20) + " " + (items[i % 60] + " " + items[i % 7] if i % 3 else "") for i in range(30)] + [None, "", "two words"] * 2
    one, many = (contamination.benchmark_hits(documents(spark, texts), benchmark, name="hits", block_chars=size) for size in (10**6, 160))
    rows = lambda df: sorted(map(tuple, df.select("doc_id", "text", "words", "hits").collect()), key=str)
    assert rows(one) == rows(many) and one.columns == many.columns
    few = contamination.benchmark_hits(documents(spark, ["so two words"]), benchmark, least=5).first()
    assert few["contamination"]["hits"] == []


def test_numerals_are_no_letters(spark):
    model = language.LanguageModel(["en"], language.codewords(1), language.fit_languages(documents(spark, [prose(1, 50)])).weights)
    assert [r["lang"] for r in language.identify(model, ["½ ²", "Ⅷ", "½ a", None])] == ["und", "und", "en", "und"]


def test_very_long_documents_are_cut_in_linear_time():
    size = 12_000_001
    start, held = time.monotonic(), 0
    for sequence in packing.sequences([packing.Piece(1, 0, bytes(4 * size), size)], 2048, 64):
        held += sum(p.size for p in sequence)
    assert held == size and time.monotonic() - start < 20


def test_documents_without_an_id_are_compared_last(spark):
    texts = [prose(i, 60) for i in range(5)]
    table = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert sorted(r["fingerprint"] for r in spots.compare_with_next(table).collect()) == sorted(map(spots.spots, texts))
    mixed = spark.createDataFrame([(2, texts[0]), (None, texts[1]), (1, texts[2])], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in spots.compare_with_next(mixed).collect()}
    assert rows[1]["near_next"] == spots.likeness(spots.spots(texts[2]), spots.spots(texts[1])) and set(rows) == {None, 1, 2}
