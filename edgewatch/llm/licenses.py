"""Finds licence notices in texts with a positional index of rare licence words.

Each known notice has a mandatory key phrase. The index lists, for the rarest words of the notices
(highest inverse document frequency among them), where they stand in which notice. A text's rare words
are looked up there. The place of the word less its place in the notice is where the notice would begin,
and the key phrase must stand at its own place after that. All of it is built-in column functions on
one row, so nothing is shuffled however common a notice is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence notice as lower-case words, with the phrase that must stand in it word for word."""

    label: str
    key: str
    text: str


#: Common wordings of licence notices, without punctuation.
NOTICES = (
    Notice("mit", "mit license", "released under the mit license"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("gpl", "general public license", "licensed under the gnu general public license version 3"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: str) -> Column:
    return F.array(*map(F.lit, text.split()))


def _lead(notice: Notice) -> int:
    """Words of the notice before its key phrase."""
    words, key = notice.text.split(), notice.key.split()
    return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


def _index(notices: tuple[Notice, ...]) -> dict[str, list[tuple[int, int]]]:
    """Postings (notice, place in it) of the rarest word of each notice's key phrase."""
    seen_in = Counter(word for notice in notices for word in set(notice.text.split()))
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        words, begin = notice.text.split(), _lead(notice)
        place = max(range(begin, begin + len(notice.key.split())), key=lambda i: math.log(len(notices) / seen_in[words[i]]))
        postings.setdefault(words[place], []).append((number, place))
    return postings


def license_places(text: Column, notices: tuple[Notice, ...] = NOTICES) -> Column:
    """Struct of ``n_words`` and ``places``: an array of (label, key, start, likeness), by start, for every
    place where a notice's key phrase stands. ``start`` is the phrase's first word, counted from 0;
    ``likeness`` is the share of the notice's words that stand in their places around it.

    Words are runs of ASCII letters, digits and non-ASCII characters. Null and empty texts have none.
    """
    postings = _index(notices)
    lookup = F.create_map(*(x for word, found in postings.items() for x in (
        F.lit(word), F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(p).alias("place")) for n, p in found)))))
    known = F.array(*(F.struct(
        F.lit(n.label).alias("label"), F.lit(n.key).alias("key"), _words(n.key).alias("phrase"), _words(n.text).alias("words"),
        F.lit(_lead(n)).alias("lead")) for n in notices))
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))

    def places(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), lookup[w].alias("found"))), lambda h: h["found"].isNotNull())
        begins = F.flatten(F.transform(hits, lambda h: F.transform(h["found"], lambda f: F.struct(
            known[f["notice"]].alias("notice"), (h["at"] - f["place"]).alias("begin")))))
        standing = F.filter(begins, lambda b: _let(b["begin"] + b["notice"]["lead"], lambda start: (start >= 0) & (
            F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(b["notice"]["phrase"])) == b["notice"]["phrase"])))
        return F.array_sort(F.transform(standing, lambda b: F.struct(
            (b["begin"] + b["notice"]["lead"]).cast("long").alias("start"), b["notice"]["label"].alias("label"), b["notice"]["key"].alias("key"),
            (F.size(F.filter(F.transform(b["notice"]["words"], lambda w, i: F.get(words, b["begin"] + i) == w), lambda same: same))
             / F.size(b["notice"]["words"])).alias("likeness"))))

    none = F.array().cast("array<struct<start: bigint, label: string, key: string, likeness: double>>")
    rare = F.array(*map(F.lit, postings))
    return _let(F.split(plain, " "), lambda words: F.struct(
        F.when(words[0] == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"),
        F.when(F.arrays_overlap(words, rare), places(words)).otherwise(none).alias("places")))
