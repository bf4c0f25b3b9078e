"""Finds credentials in texts, also where they are encoded, and masks them.

Texts are searched as they stand, then layer by layer: a worklist unwraps percent and backslash escapes,
base64 and compressed data inside it until nothing new appears. A decoded layer has one character for each
byte, so that data inside it stays whole. A layer that was met before at the same place is not searched
again, so data that decodes to itself ends. Finds in a layer are reported at the place in the original
text that they were decoded from; in base64 over several lines, these are the lines that hold them.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import types as T

from .text import per_text

#: Kinds in the order in which finds at the same place are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_ESCAPE = re.compile(r"""%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\[bfnrt"'/\\]""")
_LAST_ESCAPE = re.compile(_ESCAPE.pattern.join(("(?:", r")\Z")))
#: The beginning of an escape that more characters may complete.
_BEGUN = re.compile(r"(?:%[0-9A-Fa-f]?|\\(?:u[0-9A-Fa-f]{0,3}|x[0-9A-Fa-f]?)?)\Z")
_LONGEST_ESCAPE = 6
#: How escaped compressed data begins, at any level.
_HIDDEN = re.compile(r"(?i)#1f#8b|(?:x|#78)(?:#(?:01|5e|9c|da)|\^)".replace("#", r"(?:%(?:25)*|(?<!\\)\\+(?:x|u00))"))
_CONTROLS = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
#: Base64, also over several lines. Shorter runs can't hold the shortest credential of 16 characters.
_LEAST = 22
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{%d,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}" % _LEAST)
_LINE = re.compile("[A-Za-z0-9+/_=-]+")
#: How gzip and zlib data begins.
_COMPRESSED = re.compile("\x1f\x8b|x[\x01\x5e\x9c\xda]")
_COMPRESSED_BYTES = re.compile(_COMPRESSED.pattern.encode("latin-1"))
#: Base64 over any number of lines and escapes, from its end.
_ENCODED_BACKWARDS = re.compile(rb"[A-Za-z0-9+/_=%\\-]*(?:[ \t]*\n\r?[A-Za-z0-9+/_=%\\-]+)*")
#: Compressed bytes that are read at once.
_READ = 1 << 12
#: Decompressed data is searched in parts of so many bytes, each with the end of the one before.
_PART, _OVERLAP = 1 << 24, 1 << 12

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("decoded", T.BooleanType())]))

Place = Callable[[int, int], tuple[int, int]]


def plain_finds(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of the credentials that stand in ``text`` itself."""
    for find in _ASSIGN.finditer(text):
        if len(find[2]) >= 12:
            yield find.start(), 0, find.end()
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for find in pattern.finditer(text):
            yield find.start(), kind, find.end()


def _resolved(raw: str) -> str:
    if raw[0] == "%":
        return chr(int(raw[1:], 16))
    return chr(int(raw[2:], 16)) if len(raw) > 2 else _CONTROLS.get(raw[1], raw[1])


def _unescaped(text: str) -> Iterator[tuple[str, Place]]:
    """The text with all escapes resolved, also those that others make. Compressed data may hold bytes that only
    look like escapes, so where there may be some, the text with one level resolved follows."""
    if _ESCAPE.search(text):
        yield _without_escapes(text, True)
        if _HIDDEN.search(text):
            yield _without_escapes(text, False)


def _without_escapes(text: str, nested: bool) -> tuple[str, Place]:
    out: list[str] = []
    begins: list[int] = []  # where each piece begins in the result
    sources: list[tuple[int, int]] = []  # and the part of the text it was made of
    at = length = 0

    def put(piece: str, start: int, end: int) -> None:
        nonlocal length
        out.append(piece)
        begins.append(length)
        sources.append((start, end))
        length += len(piece)

    while escape := _ESCAPE.search(text, at):
        if escape.start() > at:
            put(text[at : escape.start()], at, escape.start())
        put(_resolved(escape[0]), *escape.span())
        at = escape.end()
        while nested:  # the resolved character may end an escape, or begin one with what follows
            tail = "".join(piece[-_LONGEST_ESCAPE:] for piece in out[-_LONGEST_ESCAPE:])[-_LONGEST_ESCAPE:]
            if found := _LAST_ESCAPE.search(tail):
                start, left = sources[-1][1], len(found[0])
                while left:
                    piece, (begin, end) = out.pop(), sources.pop()
                    begins.pop()
                    length -= len(piece)
                    if len(piece) > left:  # only an untouched stretch is longer
                        put(piece[:-left], begin, end - left)
                        start, left = end - left, 0
                    else:
                        start, left = begin, left - len(piece)
                put(_resolved(found[0]), start, at)
            elif at < len(text) and text[at] not in "%\\" and _BEGUN.search(tail):
                put(text[at], at, at + 1)
                at += 1
            else:
                break
    put(text[at:], at, len(text))

    def outer(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        begin, stop = sources[first][0], sources[last][1]
        if len(out[first]) > 1:
            begin += start - begins[first]
        if len(out[last]) > 1:
            stop = sources[last][0] + end - begins[last]
        return begin, stop

    return "".join(out), outer


def _inflated(data: bytes, at: int) -> Iterator[tuple[bytes, int]]:
    """What the data from ``at`` on decompresses to, piece by piece, and where the input read so far ends."""
    unzip = zlib.decompressobj(47)
    while at < len(data) and not unzip.eof:
        piece = data[at : at + _READ]
        try:
            out = unzip.decompress(piece)
        except zlib.error:
            return
        at += len(piece) - len(unzip.unused_data)
        yield out, at


def _unfinished(data: bytes) -> int:
    """Where the encoded or compressed data begins that the end of ``data`` may have cut."""
    begin = max(0, len(data) - _OVERLAP - _ENCODED_BACKWARDS.match(data[::-1]).end())
    for header in _COMPRESSED_BYTES.finditer(data, 0, begin):
        end = max((end for _, end in _inflated(data, header.start())), default=0)
        if end == len(data):
            return header.start()
    return begin


def _decompressed(text: str) -> Iterator[tuple[str, Place]]:
    """What compressed data anywhere in the text holds, in parts. Encoded data that reaches over the end of a part
    is kept for the next one."""
    data = b""
    for header in _COMPRESSED.finditer(text):
        data = data or text.encode("latin-1", "replace")
        end = 0
        for _, end in _inflated(data, header.start()):
            pass
        if not end:
            continue
        where, held, enough = (header.start(), end), bytearray(), _PART
        for out, at in _inflated(data, header.start()):
            held += out
            if held and (len(held) >= enough or at == end):
                yield held.decode("latin-1"), lambda start, end, where=where: where
                if at < end:
                    del held[: _unfinished(bytes(held))]
                    enough = len(held) + _PART


def _decoded(text: str, lines: list[tuple[int, int]]) -> tuple[str, Place]:
    """The base64 data in these lines of the text."""
    parts = [text[a:b].rstrip("=") for a, b in lines]
    begins = [0, *accumulate(map(len, parts))]
    letters = "".join(parts).replace("-", "+").replace("_", "/")
    letters = letters[: len(letters) - (len(letters) % 4 == 1)]  # a single letter more holds no byte

    def outer(start: int, end: int) -> tuple[int, int]:
        first, last = (bisect_right(begins, letter) - 1 for letter in (start * 4 // 3, (end - 1) * 4 // 3 + 1))
        return lines[first][0], lines[last][1]

    return base64.b64decode(letters + "=" * (-len(letters) % 4)).decode("latin-1"), outer


def _unwrapped(text: str) -> Iterator[tuple[str, Place]]:
    """What base64 runs hold. Over several lines, a run may be one piece of data, one for each line, or have
    others before it: all its lines, each line, and lines of one length with the next are decoded."""
    for run in _BASE64.finditer(text):
        lines = [line.span() for line in _LINE.finditer(text, *run.span())]
        sizes = [b - a for a, b in lines]
        yield _decoded(text, lines)
        if len(lines) == 1:
            continue
        begin = 0
        for i, size in enumerate(sizes):
            if size >= _LEAST:
                yield _decoded(text, lines[i : i + 1])
            if i + 1 == len(sizes) or sizes[i + 1] != size:
                stop = i + 2 if i + 1 < len(sizes) and sizes[i + 1] < size else i + 1
                if stop - begin > 1 and size >= _LEAST:
                    yield _decoded(text, lines[begin:stop])
                begin = i + 1


def _layers(text: str) -> Iterator[tuple[str, Place]]:
    for unwrap in (_unescaped, _decompressed, _unwrapped):
        yield from unwrap(text)


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end (code points, end exclusive) of every find, and whether it had to be decoded."""
    plain = set(plain_finds(text))
    decoded: set[tuple[int, int, int]] = set()
    # Layers are unwrapped depth first, so that few are held at once. Each knows its places in the one around it.
    met, work, places = set(), [_layers(text)], []

    def place(start: int, end: int) -> tuple[int, int]:
        for outer in reversed(places):
            start, end = outer(start, end)
        return start, end

    while work:
        inner, outer = next(work[-1], (None, None))
        if inner is None:
            work.pop()
            if places:
                places.pop()
        elif inner:
            places.append(outer)
            if (layer := (hash(inner), place(0, len(inner)))) in met:
                places.pop()
                continue
            met.add(layer)
            work.append(_layers(inner))
            for start, kind, end in plain_finds(inner):
                begin, stop = place(start, end)
                decoded.add((begin, kind, stop))
    return [(KINDS[kind], start, end, (start, kind, end) not in plain) for start, kind, end in sorted(plain | decoded)]


def mask_secrets(text: str) -> str:
    """The text with every find replaced by ``[secret]``; a text without any stays as it is."""
    out, at = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= at:
            out += text[at:start], "[secret]"
        at = max(at, end)
    return "".join(out) + text[at:]


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, decoded) for a text column, ordered by start, then kind. Null and
    empty texts have none. ``decoded`` marks finds that only an unwrapped layer shows."""
    return per_text(find_secrets, SPANS)(text)


def masked(text: Column) -> Column:
    """The text column with credentials masked. Null text becomes empty."""
    return per_text(mask_secrets, T.StringType())(text)
