"""Identifies the language of texts with error-correcting output codes.

Every language has a codeword. For each bit of the code a binary classifier over byte trigrams tells the
languages with a 1 there from those with a 0. A text's answers are compared with all codewords, each
answer weighted by the loss it would mean, and the nearest codeword names the language. Where two
codewords are nearly as close, the answer is marked as ambiguous.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Trigrams are hashed to so many features.
_FEATURES = 1 << 16
#: Bytes whose features are weighed at once.
_CHUNK = 1 << 20
#: Letters for Spark, with characters that are newer than its tables.
_SPARK_LETTER = r"[\p{L}\p{Cn}]"
UNKNOWN = "und"
RESULT = "struct<lang: string, score: double, ambiguous: boolean>"
_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


class LanguageModel(NamedTuple):
    """Languages, their codewords (-1 and 1, one row each) and the trigram weights of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(count: int, tries: int = 200) -> np.ndarray:
    """Codewords of -1 and 1 for ``count`` languages: every way to part them for up to six, else random
    words of 10 bits for each doubling, drawn ``tries`` times for the largest least distance."""
    if count <= 6:
        columns = [c for n in range(1, count) for c in combinations(range(count), n) if 0 in c]
        return np.array([[1 if i in c else -1 for c in columns] for i in range(count)], "f4").reshape(count, -1)
    draw, best, most = random.Random(0), None, -1
    for _ in range(tries):
        codes = np.array([[draw.choice((-1, 1)) for _ in range(10 * count.bit_length())] for _ in range(count)], "f4")
        apart = codes @ codes.T
        np.fill_diagonal(apart, -np.inf)
        if (least := -apart.max()) > most or best is None:
            best, most = codes, least
    return best


def _features(raw: bytes) -> np.ndarray:
    """The hashed trigram that starts at each byte but the last two."""
    b = np.frombuffer(raw, "u1").astype("u4")
    return ((b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761)) >> np.uint32(16)


def _raw(text: str) -> bytes:
    return b" " + text.lower().encode() + b"  "


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for null."""
    return F.coalesce(text.rlike(_SPARK_LETTER), F.lit(False))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram feature occurs in the texts of each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            if any(map(str.isalpha, text.as_py())):
                sums = counts.setdefault(lang.as_py(), np.zeros(_FEATURES, "i8"))
                features = _features(_raw(text.as_py()))
                for at in range(0, len(features), _CHUNK):
                    sums += np.bincount(features[at : at + _CHUNK], minlength=_FEATURES)
    if counts:
        yield pa.record_batch({"lang": pa.array(counts, pa.string()), "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())})


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of at most ``per_language`` texts of each language, those whose
    hash of text is lowest. Rows where either is null, or the text has no letter, teach nothing."""
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text", F.xxhash64("text").alias("draw"))
    # The lowest hashes are found on the hashes alone, so that no text is shuffled for it, and among those
    # below a bound that twice as many are expected under, so that no task sorts a whole language. Copies
    # go first: the bound must follow from the number of different texts. There is one size a language;
    # sending them to the hashes keeps the hashes of a language apart.
    first = Window.partitionBy("lang").orderBy("draw")
    hashes = usable.select("lang", "draw").distinct()
    sizes = hashes.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    low = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts") <= 2 * per_language
    drawn = hashes.join(F.broadcast(sizes), "lang").where(low).select("lang", "draw", F.row_number().over(first).alias("n")).where(F.col("n") <= per_language).drop("n")
    texts = usable.join(F.broadcast(drawn), ["lang", "draw"], "left_semi").select("lang", "text").distinct()
    # Trigrams are counted where the texts are; Spark's driver gets one array a language.
    counts = {r.lang: np.frombuffer(r.counts, "i8").astype("f8")
              for r in texts.repartition("lang").mapInArrow(_counted, "lang string, counts binary").collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0), "f4"), np.zeros((_FEATURES, 0), "f4"))
    codes = codewords(len(languages))
    shares = np.array([counts[x] / counts[x].sum() for x in languages])
    ones, zeros = (codes.T > 0) @ shares, (codes.T < 0) @ shares
    # Each side's shares are smoothed as if it had seen every trigram a little.
    ones, zeros = (s / np.maximum(s.sum(1, keepdims=True), 1e-9) + 1e-6 for s in (ones, zeros))
    return LanguageModel(languages, codes, np.log(ones / zeros).T.astype("f4"))


def _answers(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Each text's answer for each bit: the mean weight of its trigrams, positive for a 1."""
    out = np.zeros((len(texts), model.weights.shape[1]))
    for i, text in enumerate(texts):
        features = _features(_raw(text))
        for at in range(0, len(features), _CHUNK):
            out[i] += model.weights[features[at : at + _CHUNK]].sum(0, dtype="f8")
        out[i] /= len(features)
    return out


def identify(model: LanguageModel, texts: list[str | None]) -> list[dict]:
    found = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
    results = [{"lang": UNKNOWN, "score": 0.0, "ambiguous": False}] * len(texts)
    if not found:
        return results
    # Logistic loss of every answer against every codeword; 8 turns mean log-odds into confident answers.
    losses = np.logaddexp(0, -8 * _answers(model, [texts[i] for i in found])[:, None, :] * model.codes[None]).sum(2)
    chances = np.exp(losses.min(1, keepdims=True) - losses)
    chances /= chances.sum(1, keepdims=True)
    order = np.sort(chances, 1)
    for i, best, chance, rest in zip(found, chances.argmax(1), order[:, -1], order, strict=True):
        second = rest[-2] if len(rest) > 1 else 0.0
        results[i] = {"lang": model.languages[best], "score": float(chance), "ambiguous": bool(chance - second < 0.1)}
    return results


def language(documents: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each text. Null texts and texts without
    a letter are ``und`` with score 0, as are all texts if the model knows no language."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(identify(LanguageModel(*shared.value), texts.to_pylist()), _TYPE)

    return F.arrow_udf(run, RESULT)(F.col(text))
