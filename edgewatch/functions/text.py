"""Text helpers: byte decoding, whitespace splitting and the status-code test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as whitespace; header names in a "#Fields:" line are
# separated by any run of them.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def decode_utf8(raw: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, as a replacing decoder does."""
    return F.make_valid_utf8(raw.cast("string"))


def strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def split_ws(text: Column) -> Column:
    """Whitespace-separated words of ``text``; an all-blank text gives an empty array."""
    stripped = strip_ws(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, f"{WHITESPACE_CLASS}+", -1)
    )


def digits_only(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits and nothing else (no sign, space or CR)."""
    return text.rlike("^[0-9]+\\z")


def status_code(status: Column) -> Column:
    """The value of an all-digit status as a decimal (any length), else null."""
    return F.when(digits_only(status), status.try_cast("decimal(38,0)"))


def is_4xx(status: Column) -> Column:
    code = status_code(status)
    return F.coalesce((code >= 400) & (code <= 499), F.lit(False))


def is_5xx(status: Column) -> Column:
    code = status_code(status)
    return F.coalesce((code >= 500) & (code <= 599), F.lit(False))


def present(text: Column) -> Column:
    """Not null and not the empty string (a '-' placeholder still counts as a value)."""
    return text.isNotNull() & (text != "")
