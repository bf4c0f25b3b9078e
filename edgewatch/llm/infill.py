"""Rearranges texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at two places drawn from its document's id, and the middle
goes last. The places are numbers of characters; they are found in UTF-8 without decoding it. Eight bytes are
looked at as one integer: bit arithmetic marks the bytes that end a character, counting the marks gives
running totals, a search in these finds the word of a character, and its marks the byte.
"""

from __future__ import annotations

import re
from hashlib import sha256
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks that begin each part of a rearranged text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = re.compile(b"|".join((PREFIX, SUFFIX, MIDDLE)))
_ONES = np.uint64(0x0101010101010101)
_MADE = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


class Characters:
    """Where characters end in UTF-8 bytes."""

    def __init__(self, raw: np.ndarray):
        padded = np.zeros(len(raw) // 8 * 8 + 8, "u1")
        padded[: len(raw)] = raw
        words = padded.view("<u8")
        begins = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & _ONES  # all but bytes 10xxxxxx
        # A byte ends its character if the next one begins another.
        self.ends = begins >> np.uint64(8) | np.append(begins[1:], _ONES) << np.uint64(56)
        self.totals = np.cumsum(np.bitwise_count(self.ends), dtype="i8")

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many characters end before each byte."""
        words, inside = places >> 3, (places & 7).astype("u8") * np.uint64(8)
        marks = self.ends[words]
        here = np.bitwise_count(marks & ((np.uint64(1) << inside) - np.uint64(1)))
        return self.totals[words] - np.bitwise_count(marks) + here

    def after(self, counts: np.ndarray) -> np.ndarray:
        """The byte behind each number of characters."""
        words = np.searchsorted(self.totals, counts)
        marks = self.ends[words]
        surplus = counts - (self.totals[words] - np.bitwise_count(marks))
        for nth in range(2, 9):  # drops the marks before the one looked for
            marks = np.where(surplus >= nth, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return np.where(counts > 0, words * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3) + 1, 0)


def cut_places(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of characters, and where its draws cut it, ascending, in characters and in bytes. A draw
    counts modulo one more than the text's characters."""
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset :][: len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0] : offsets[-1]]
    characters, offsets = Characters(raw), offsets - offsets[0]
    begins = characters.before(offsets)
    sizes = np.diff(begins)
    chars = np.sort(draws % (sizes[:, None] + 1), 1)
    places = characters.after((chars + begins[:-1, None]).ravel()).reshape(chars.shape)
    return sizes, chars, np.where(chars > 0, places - offsets[:-1, None], 0)


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    return unpack(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def _arranged(text: bytes, form: str, first: int, second: int) -> bytes:
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))


def fill_in_middle(doc_id: Column, text: Column, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> Column:
    """Struct of ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for each text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` for ``suffix_first`` in a hundred of them (suffix, prefix,
    middle), or ``plain`` for ``plain`` in a hundred texts, for null and empty ones and for those that hold a mark
    themselves. Plain texts stay as they are and have null counts. The same ``doc_id`` and ``seed`` always cut a
    text in the same places; a null ``doc_id`` draws like an empty one.
    """

    def run(ids: pa.Array, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_binary())
        draws = np.array([_draws(seed, i) for i in ids.to_pylist()], "i8").reshape(-1, 4)
        sizes, chars, places = cut_places(texts, draws[:, :2])
        rows = []
        for text, n, (first, second), at, (_, _, third, fourth) in zip(
                (t.as_py() for t in texts), sizes.tolist(), chars.tolist(), places.tolist(), draws.tolist(), strict=True):
            if not text or third % 100 >= 100 - plain or _MARK.search(text):
                rows.append((n, "plain", None, None, text))
            else:
                form = "spm" if fourth % 100 < suffix_first else "psm"
                rows.append((n, form, first, second - first, _arranged(text, form, *at)))
        columns = zip(*rows) if rows else [()] * len(_MADE)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MADE, strict=True)], fields=list(_MADE))

    return F.arrow_udf(run, "n long, form string, prefix_chars long, middle_chars long, output string")(doc_id, text)


def _rebuilt(output: bytes, form: str) -> bytes:
    if form == "plain":
        return output
    _, one, other, middle = _MARK.split(output)
    return one + middle + other if form == "psm" else other + middle + one


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""

    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip((o.as_py() for o in outputs.cast(pa.binary())), forms.to_pylist(), strict=True)
        return pa.array((_rebuilt(*row) for row in rows), pa.string(), size=len(outputs))

    return F.arrow_udf(run, "string")(output, form)
