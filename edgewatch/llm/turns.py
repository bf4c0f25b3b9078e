"""Repairs the turns of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in pairs. Edits
make it so: (K)eep a turn, (R)ename its role to user or assistant, (D)elete it, or (I)nsert an empty one.
The cheapest edits are searched for with iterative-deepening A*: depth first, in alphabetical order, under a cost
bound that rises until a path ends well. What failed with the same budget or more is not tried again. So
the first path found is the answer, and the first in the alphabet of those that cost the same.

Long conversations are searched in stretches, for each role that a stretch may follow and end with. What
all ways so far have in common is settled, so memory doesn't grow with a conversation.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Roles that may follow a turn, by their initials; an edit that makes a turn makes the last one.
_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
#: What a whole conversation may end with.
_ENDS = ("", "a")
_RENAME, _DELETE, _INSERT, _CUT_SHORT = 2, 3, 2, 1
#: Turns that are searched at once.
STRETCH = 8
_WHITE = r" \t-\r"
FAULTS = ("blank", "duplicate", "truncated")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None

    @property
    def code(self) -> str:
        """One letter for all that the search must know: x for a turn that must go, else the role's initial (-
        for other roles), as a capital (+) if the text is cut short."""
        if self.fault in ("blank", "duplicate"):
            return "x"
        letter = self.role[:1] if self.role[:1] in ("s", "u", "a") else "-"
        return letter if not self.fault else letter.upper().replace("-", "+")


def _least(code: str) -> int:
    """No way to deal with a turn is cheaper."""
    return _DELETE if code == "x" else (_RENAME if code in "-+" else 0) + (_CUT_SHORT if code in "SUA+" else 0)


@lru_cache(1 << 16)
def cheapest(codes: str, last: str, ends: tuple[str, ...], closed: bool) -> tuple[int, str] | None:
    """Cost and edits for turns after one of role ``last`` so that one of a role in ``ends`` is the last. Turns
    are inserted before others, and behind all only if that closes the conversation."""
    if last and last not in ends and not {*ends} & {"u", "a"}:
        return None  # nothing leads back to the beginning or a system turn
    rest = [0]
    for code in reversed(codes):
        rest.append(rest[-1] + _least(code))
    rest.reverse()
    failed: dict[tuple[int, str], int] = {}

    def search(at: int, last: str, budget: int) -> str | None:
        if budget < rest[at] or budget <= failed.get((at, last), -1):
            return None
        more = at < len(codes)
        if not more and last in ends:
            return ""
        made, steps = _FOLLOWERS[last][-1], []
        if more:
            steps.append(("D", _DELETE, at + 1, last))
        if more or closed:
            steps.append(("I", _INSERT, at, made))
        if more and (code := codes[at]) != "x":
            short = _CUT_SHORT if code in "SUA+" else 0
            if code.lower() in _FOLLOWERS[last]:
                steps.append(("K", short, at + 1, code.lower()))
            steps.append(("R", _RENAME + short, at + 1, made))
        for edit, cost, following, role in steps:
            if (found := search(following, role, budget - cost)) is not None:
                return edit + found
        failed[at, last] = budget
        return None

    # Deleting all turns and inserting a pair reaches every end that can be reached without keeping one.
    for bound in range(rest[0], _DELETE * len(codes) + 2 * _INSERT + 1):
        if (found := search(0, last, bound)) is not None:
            return bound, found
    return None


def edits(turns: Iterable[Turn]) -> Iterator[tuple[str, Turn | None, str, int]]:
    """The cheapest edits in order, each with its turn (none for an insertion), the role it leaves and its cost."""
    turns, waiting = iter(turns), deque()
    ways, last = {"": (0, "")}, ""
    stretch = list(islice(turns, STRETCH))
    while stretch is not None:
        following = list(islice(turns, STRETCH)) or None
        codes, found = "".join(t.code for t in stretch), {}
        for ends in [(role,) for role in _FOLLOWERS] if following else [_ENDS]:
            through = ((way, cheapest(codes, role, ends, not following)) for role, way in ways.items())
            if possible := [(way[0] + more[0], way[1] + more[1]) for way, more in through if more]:
                found[ends[0]] = min(possible)
        waiting += stretch
        settled = commonprefix([path for _, path in found.values()])
        for edit in settled:
            turn = None if edit == "I" else waiting.popleft()
            cost = {"D": _DELETE, "I": _INSERT, "K": 0, "R": _RENAME}[edit]
            if edit in "KR" and turn.fault:
                cost += _CUT_SHORT
            role = turn.role if edit in "DK" else _ROLES[_FOLLOWERS[last][-1]]
            last = last if edit == "D" else role[:1]
            yield edit, turn, role, cost
        ways = {role: (cost, path[len(settled):]) for role, (cost, path) in found.items()}
        stretch = following


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conversation with its turns, read as they are needed."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    for conv_id, turns in groupby(rows, itemgetter(0)):
        yield conv_id, (Turn(*row[2:]) for row in turns if row[1])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), schema, strict=True)], schema=schema)


def _in_order(turns: DataFrame, listed: DataFrame | None) -> DataFrame:
    """``conv_id``, ``real``, ``turn``, ``role``, ``text`` and first ``fault``, whole conversations in order. Those in
    ``listed`` begin with a row that isn't real, so that they are met even without turns."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(True).alias("real"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    if listed is not None:
        rows = rows.unionByName(listed.select("conv_id", F.lit(False).alias("real")).distinct(), allowMissingColumns=True)
    order = F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    blank, ended = ~F.col("text").rlike(f"[^{_WHITE}]"), F.col("text").rlike(rf"[.!?][{_WHITE}]*\z")
    fault = F.when(blank, FAULTS[0]).when(copy > 1, FAULTS[1]).when(~ended, FAULTS[2])
    # One shuffle serves both the search for copies and the order: copies are in one conversation.
    return rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "real", *order)


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: ``conv_id``, ``place`` (from 0), ``edit``, ``turn``, ``role`` (as repaired),
    ``text`` and ``fault``. The rows whose ``edit`` is not D are the repaired conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns stand in order of
    ``turn`` (nulls first), then role and text. Null roles and texts count as empty; rows without a ``conv_id`` are
    one conversation. A turn's fault is the first of: ``blank`` (only white space), ``duplicate`` (role and text
    stood earlier) and ``truncated`` (doesn't end with a full stop, exclamation or question mark). Blank turns and
    duplicates always go.
    """
    schema = StructType([turns.schema["conv_id"], *_fields("place long, edit string, turn long, role string, text string, fault string")])
    columns = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((
            (conv_id, place, edit, turn and turn.turn, role, turn.text if turn else "", turn and turn.fault)
            for conv_id, rows in _conversations(batches) for place, (edit, turn, role, _) in enumerate(edits(rows))), columns)

    return _in_order(turns, None).mapInArrow(run, schema)


def repair_report(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row for each conversation with what ``repair`` finds and does there.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and ``truncated``
    the faults, ``illegal`` the neighbours whose roles may not follow each other, ``cost`` and ``audit`` are the
    edits' cost and letters, ``repaired_sha256`` is the hash of the repaired turns as lines ``role:text``. ``listed``
    names conversations (``conv_id``) that get a row even if ``turns`` has none of theirs. A conversation passes
    through one task, because its hash needs it in order, but is never held as a whole.
    """
    schema = StructType([turns.schema["conv_id"], *_fields(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")])
    columns = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv_id, *_summed_up(rows)) for conv_id, rows in _conversations(batches)), columns)

    return _in_order(turns, listed).mapInArrow(run, schema)


def _summed_up(turns: Iterator[Turn]) -> tuple:
    numbers, faults, illegal = [], Counter(), 0  # the first turn number, the last and how many differ

    def counted() -> Iterator[Turn]:
        nonlocal numbers, illegal
        before = None
        for turn in turns:
            if turn.turn is not None and (not numbers or turn.turn != numbers[1]):
                numbers = [numbers[0], turn.turn, numbers[2] + 1] if numbers else [turn.turn, turn.turn, 1]
            faults[turn.fault] += 1
            illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
            before = turn.role[:1]
            yield turn

    audit, total, repaired, between = [], 0, sha256(), b""
    for edit, turn, role, cost in edits(counted()):
        audit.append(edit)
        total += cost
        if edit != "D":
            repaired.update(between + f"{role}:{turn.text if turn else ''}".encode())
            between = b"\n"
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return gaps, *(faults[f] for f in FAULTS), illegal, total, "".join(audit), repaired.hexdigest()


def _fields(columns: str) -> StructType:
    return StructType.fromDDL(columns)
