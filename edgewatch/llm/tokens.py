"""Whole-text tokenizing with the ``tokenizers`` library, made fast by remembering words.

Byte-pair encodings never merge across the word boundaries of their splitting pattern. A text's ids
are therefore the ids of its pieces between blanks, one after the other, and most pieces occur again
and again. Each Python worker keeps the ids of the pieces it has met, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from struct import pack

from tokenizers import Tokenizer

#: Pieces a worker remembers (about 200 bytes each) before it starts afresh.
REMEMBERED = 1_000_000
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def vocabulary_text(path: str | None, name: str) -> str:
    """The vocabulary file at ``path``, or file ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character: itself if it is one,
    else the next free character from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Unsplittable(Exception):
    """A piece has more white space at its edge, so its ids depend on its neighbours."""


class TextEncoder(dict):
    """Gives a text's ids as little-endian unsigned 32-bit integers; maps pieces to theirs."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        settings = json.loads(vocabulary)
        self.model = self.tokenizer.model
        self.lower = any(n.get("type") == "Lowercase" for n in (settings["normalizer"] or {}).get("normalizers", []))
        self.blanks_count = (settings["pre_tokenizer"] or {}).get("use_regex", False)
        self.letters = _byte_letters()
        self.marks: dict[str, bytes] = {}
        self.line_feed = self._whole("\n")

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        if not self.blanks_count:  # white space only separates
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            return b"".join((self._first(first), *map(self.__getitem__, rest)))
        except _Unsplittable:
            return self._whole(text)

    def _first(self, piece: str) -> bytes:
        if piece and (piece[-1].isspace() or piece[0].isspace()):
            raise _Unsplittable
        return self._whole(piece)

    def __missing__(self, piece: str) -> bytes:
        if not self.blanks_count:
            ids = self._piece("", piece) if piece else b""
        else:
            lead, word = ("\n", piece[1:]) if piece[:1] == "\n" else (" ", piece)
            if not word or word[0].isspace() or word[-1].isspace():
                raise _Unsplittable
            ids = self.line_feed + self._piece("", word) if lead == "\n" else self._piece(" ", word)
        self[piece] = ids
        return ids

    def _piece(self, lead: str, word: str) -> bytes:
        """Letters of one word go straight to the merge table; all else through the whole library."""
        if not (plain := _PLAIN.fullmatch(word)):
            return self._whole(lead + word)
        letters, marks = plain.groups()
        if not marks:
            return self._letters(lead + letters)
        if marks not in self.marks:
            self.marks[marks] = self._whole(marks)
        known = lead or not self.blanks_count
        return (self[letters] if known else self._letters(letters)) + self.marks[marks]

    def _letters(self, word: str) -> bytes:
        if self.lower:
            word = word.lower()
        if not word.isalpha() or not word.isascii():
            word = "".join([self.letters[b] for b in word.encode()])
        ids = [t.id for t in self.model.tokenize(word)]
        return pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """This process's encoder for a vocabulary; later tasks of a worker find its words again."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]
