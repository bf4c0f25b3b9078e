"""Conversation repair against a plain shortest-path search. All turns are made up for the tests."""

import heapq
import random
from collections import defaultdict

import pytest

from edgewatch.llm import turns

_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"


def plain_search(rows):
    """Cost, letters and result for (role, text, fault) rows, always going on from the cheapest place."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, made = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(made)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        new = _FOLLOWERS[last][-1]
        heapq.heappush(heap, (cost + 2, audit + "I", at, new, (*made, (_NAMES[new], ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, made))
            if fault not in ("blank", "duplicate"):
                short = fault == "truncated"
                if role and role[0] in _FOLLOWERS[last]:
                    heapq.heappush(heap, (cost + short, audit + "K", at + 1, role[0], (*made, (role, text))))
                heapq.heappush(heap, (cost + 2 + short, audit + "R", at + 1, new, (*made, (_NAMES[new], text))))


def conversation(seed, length):
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "and so", " \n", None, "", "Why? ", "Well. "]
    return [(None if draw.random() < 0.05 else i * 2 - 3, roles[i % 2] if draw.random() < 0.7 else draw.choice(roles),
             f"{i}." if draw.random() < 0.6 else draw.choice(texts)) for i in range(length)]


def with_faults(rows):
    ordered = sorted(((t is not None, t or 0, (r or "").encode(), (x or "").encode()), t, r or "", x or "") for t, r, x in rows)
    seen, out = set(), []
    for _, turn, role, text in ordered:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def table(spark, conversations):
    rows = [(conv_id, *row, "other", "other") for conv_id, rows in conversations.items() for row in rows]
    return spark.createDataFrame(rows, _SCHEMA).repartition(5)


@pytest.mark.parametrize("stretch", [1, 3, turns.STRETCH])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(spark, stretch, monkeypatch):
    for seed in range(300):
        monkeypatch.setattr(turns, "STRETCH", stretch)
        rows = with_faults(conversation(seed, seed % 17))
        found = list(turns.edits(turns.Turn(*row) for row in rows))
        made = [(role, turn.text if turn else "") for edit, turn, role, _ in found if edit != "D"]
        assert (sum(f[3] for f in found), "".join(f[0] for f in found), made) == plain_search([r[1:] for r in rows])


def test_repaired_turns_and_report(spark):
    conversations = {i: conversation(900 + i, 1 + i % 13) for i in range(40)}
    conversations |= {None: conversation(5, 6), 77: [(1, "user", "Same.")] * 5, 78: conversation(8, 300)}
    got = defaultdict(list)
    for row in turns.repair(table(spark, conversations)).orderBy("place").collect():
        got[row["conv_id"]].append(row)
    report = {r["conv_id"]: r for r in turns.repair_report(table(spark, conversations)).collect()}
    assert set(got) == set(report) == set(conversations)
    for conv_id, rows in conversations.items():
        rows = with_faults(rows)
        cost, audit, made = plain_search([r[1:] for r in rows])
        assert [(r["role"], r["text"]) for r in got[conv_id] if r["edit"] != "D"] == made
        row = report[conv_id]
        assert (row["cost"], row["audit"]) == (cost, audit) == (row["cost"], "".join(r["edit"] for r in got[conv_id]))
        assert [row[f] for f in turns.FAULTS] == [sum(r[3] == f for r in rows) for f in turns.FAULTS]
        numbers = {r[0] for r in rows} - {None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_listed_conversations_without_turns(spark):
    nothing = table(spark, {1: [(0, "user", "Hello.")]}).limit(0)
    assert turns.repair(nothing).count() == 0 and turns.repair_report(nothing).count() == 0
    listed = spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    rows = turns.repair_report(nothing, listed).collect()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert sorted(map(tuple, rows), key=str) == [(4, 0, 0, 0, 0, 0, 0, "", empty), (None, 0, 0, 0, 0, 0, 0, "", empty)]
