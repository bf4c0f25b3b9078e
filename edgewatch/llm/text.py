"""Text helpers shared by the corpus operators. Null text counts as empty everywhere."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

#: ASCII bytes that end a word: all but digits and letters. Bytes of non-ASCII characters belong to words.
_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_BLANKS = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters as UTF-8, with A-Z lower-cased."""
    return (text or "").encode().lower().translate(_TO_BLANKS).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space as UTF-8, with A-Z lower-cased; punctuation stays."""
    return (text or "").encode().lower().split()


def per_text(function: Callable[[str], Any], returns: DataType) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to every text, a batch of rows at a time."""
    arrow_type = to_arrow_type(returns)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array((function(t or "") for t in texts.to_pylist()), arrow_type, size=len(texts))

    return F.arrow_udf(run, returns)


def sha256_hex(data: Column) -> Column:
    """The SHA-256 of each text's UTF-8 or each binary value in lower-case hex; null stays null. For whole texts it
    is much faster than Spark's own function."""

    def run(values: pa.Array) -> pa.Array:
        return pa.array((sha256(v.as_buffer()).hexdigest() if v.is_valid else None for v in values), pa.string(), size=len(values))

    return F.arrow_udf(run, "string")(data)
