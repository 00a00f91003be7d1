"""Cheapest repair of damaged conversations.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn.  Every turn is kept (K), given the role that is due (R)
or deleted (D), and empty turns can be inserted (I).

What is due next and the place between two turns make a node.  One pass from
the last turn to the first finds each node's cost to the end and the edits on
cheapest ways.  Among equally cheap ways the audit, the edits' letters in
order, decides.  Nodes are ranked by the first 1, 2, 4, ... letters of their
audit, each round joining a node's rank with that of the node its doubled
pointer leads to.  The ranks choose where to start, and the pointers give the
whole way without following it letter by letter.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: Costs of the edits, and what a turn that breaks off adds unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
#: Turns whose ways are searched together.
TURNS = 1 << 16

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
SUMMARY = f"{PLAN}, repaired_sha256 string"
TURN = "conv_id long, turn long, role string, text string, edit string"

# What is due: a system turn, a first user turn, a user turn or the end, an
# assistant turn.
_SYSTEM, _FIRST, _USER, _ASSISTANT = range(4)
_STARTS = (_SYSTEM, _USER)
_ROLE_DUE = "suua"
_AFTER = (_FIRST, _ASSISTANT, _ASSISTANT, _USER)
_SPACE = " \t\n\v\f\r"
_GONE = "gone"


@lru_cache(maxsize=1 << 16)
def _edits(turn: tuple[str, str] | None, after: tuple[float, ...]) -> tuple[tuple[float, ...], float, bytes, tuple[int, ...]]:
    """Costs to the end before a turn ``(role initial, fault)``, for each thing
    due, from the costs after it.

    Costs are relative to the least one, which comes second, so few different
    results occur.  Then come the letter of the least edit on a cheapest way
    (0: none) and how many nodes further it leads.  Without a turn this is the
    end of the conversation.
    """
    ways = []
    for due in range(4):
        found = [] if turn else [(after[due], 0, 0)]
        if turn:
            role, fault = turn
            found.append((after[due] + DELETE, ord("D"), 4))
            if fault != _GONE:
                extra = BROKEN_OFF if fault else 0
                step = 4 + _AFTER[due] - due
                if role == _ROLE_DUE[due]:
                    found.append((after[_AFTER[due]] + extra, ord("K"), step))
                elif due != _SYSTEM:
                    found.append((after[_AFTER[due]] + extra + REROLE, ord("R"), step))
        ways.append(found)
    costs = [min(cost for cost, *_ in found) for found in ways]
    for due in (_USER, _ASSISTANT, _FIRST):  # no cheapest way inserts two turns and is back where it was
        costs[due] = min(costs[due], costs[_AFTER[due]] + INSERT)
    for due in (_FIRST, _USER, _ASSISTANT):
        ways[due].append((costs[_AFTER[due]] + INSERT, ord("I"), _AFTER[due] - due))
    best = [min((way[1:] for way in found if way[0] == cost < math.inf), default=(0, 0)) for cost, found in zip(costs, ways)]
    low = min(costs)
    return tuple(cost - low for cost in costs), low, bytes(way[0] for way in best), tuple(way[1] for way in best)


def cheapest_audits(conversations: list[list[tuple[str, str]]]) -> list[tuple[int, str]]:
    """Cost and least audit of each conversation, given as its turns' role
    initials and faults ("gone": must be deleted, "broken off", or "")."""
    letters, steps, starts, costs = [], [], [], []
    for turns in conversations:
        after, total, found = (math.inf, math.inf, 0.0, math.inf), 0.0, []
        for turn in (None, *reversed(turns)):
            after, low, letter, step = _edits(turn, after)
            total += low
            found.append((letter, step))
        starts.append([4 * len(letters) + due for due in _STARTS])
        costs.append([total + after[due] for due in _STARTS])
        for letter, step in reversed(found):
            letters.append(letter)
            steps.append(step)
    letter = np.frombuffer(b"".join(letters), np.uint8)
    pointer = np.arange(len(letter)) + np.array(steps, np.int64).ravel()
    rank, pointers = letter.astype(np.int64), [pointer]
    while letter[pointer].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    costs, starts = np.array(costs), np.array(starts)
    order = np.where(costs == costs.min(axis=1, keepdims=True), rank[starts], len(rank) + 256)
    nodes = starts[np.arange(len(starts)), order.argmin(axis=1)]
    owner, place = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    for power in reversed(range(len(pointers))):
        further = pointers[power][nodes]
        inside = letter[further] > 0
        nodes = np.concatenate((nodes, further[inside]))
        place = np.concatenate((place, place[inside] + (1 << power)))
        owner = np.concatenate((owner, owner[inside]))
    in_order = np.lexsort((place, owner))
    text = letter[nodes[in_order]]
    ends = np.searchsorted(owner[in_order], np.arange(len(conversations)), "right")
    audits = [part.tobytes().replace(b"\0", b"").decode() for part in np.split(text, ends[:-1])]
    return [(int(cost), audit) for cost, audit in zip(costs.min(axis=1), audits)]


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the given fields."""
    types = {"long": pa.int64(), "string": pa.string()}
    names, kinds = zip(*(field.split() for field in fields.split(", ")))
    columns = [pa.array(column, types[kind]) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, names)


class _Conversation:
    """What is kept of one conversation while its turns pass by."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns: list[tuple[str, str]] = []
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        initial = (role or " ")[:1]
        if self.turns and self.turns[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        end = (text or "").rstrip(_SPACE)[-1:]
        said = hashlib.blake2b(repr((role, text)).encode(), digest_size=16).digest()
        fault = ""
        if not end:
            self.blank += 1
            fault = _GONE
        elif said in self.seen:
            self.duplicate += 1
            fault = _GONE
        elif end not in ".!?":
            self.truncated += 1
            fault = "broken off"
        self.seen.add(said)
        self.turns.append((initial, fault))

    def counts(self) -> tuple[int, ...]:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A summary of each conversation from its turns in order."""

    def planned(done: list[_Conversation]) -> pa.RecordBatch:
        found = cheapest_audits([c.turns for c in done])
        return _batch([(c.conv_id, *c.counts(), *plan) for c, plan in zip(done, found)], PLAN)

    waiting, turns = [], 0
    for batch in batches:
        for conv_id, *turn in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text"))):
            if not waiting or waiting[-1].conv_id != conv_id:
                if turns >= TURNS:
                    yield planned(waiting)
                    waiting, turns = [], 0
                waiting.append(_Conversation(conv_id))
            waiting[-1].add(*turn)
            turns += 1
    if waiting:
        yield planned(waiting)


def _repaired(rows: Iterable[dict]) -> Iterator[tuple[dict, str, str, str]]:
    """Summary, edit, role and text of every turn that a repair leaves, and at
    the end of each conversation its summary with an empty edit."""
    summary, place, last = None, 0, ""

    def inserted():
        nonlocal place, last
        while summary["audit"][place : place + 1] == "I":
            place += 1
            last = "assistant" if last[:1] == "u" else "user"
            yield summary, "I", last, ""

    for row in rows:
        if row["audit"] is not None:
            if summary:
                yield from inserted()
                yield summary, "", "", ""
            summary, place, last = row, 0, ""
            continue
        yield from inserted()
        edit = summary["audit"][place]
        place += 1
        if edit != "D":
            last = row["role"] if edit == "K" else "assistant" if last[:1] == "u" else "user"
            yield summary, edit, last, row["text"]
    if summary:
        yield from inserted()
        yield summary, "", "", ""


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _repaired_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, turn, size = [], 0, 0
    for summary, edit, role, text in _repaired(_rows(batches)):
        if not edit:
            turn = 0
            continue
        rows.append((summary["conv_id"], turn, role, text, edit))
        turn, size = turn + 1, size + len(text)
        if len(rows) == 10_000 or size > 1 << 24:
            yield _batch(rows, TURN)
            rows, size = [], 0
    if rows:
        yield _batch(rows, TURN)


def _repaired_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planned = [field.split()[0] for field in PLAN.split(", ")]
    rows, hashed, between = [], hashlib.sha256(), b""
    for summary, edit, role, text in _repaired(_rows(batches)):
        if edit:
            hashed.update(between + f"{role}:{text}".encode())
            between = b"\n"
            continue
        rows.append((*(summary[name] for name in planned), hashed.hexdigest()))
        hashed, between = hashlib.sha256(), b""
        if len(rows) == 10_000:
            yield _batch(rows, SUMMARY)
            rows = []
    if rows:
        yield _batch(rows, SUMMARY)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition, their turns in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _with_plans(turns: DataFrame) -> DataFrame:
    """Every conversation's summary, followed by its turns."""
    turns = turns.select("conv_id", "turn", "role", "text")
    plans = stored(_in_order(turns).mapInArrow(_plans, PLAN))
    return _in_order(turns.unionByName(plans, allowMissingColumns=True), F.col("audit").isNull())


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, edit)``: the turns that the cheapest
    repair leaves, numbered from 0, each with its edit K, R or I.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns come in the order of ``turn``, nulls first, equal
    numbers by role and text.  A turn that is blank (null included) or repeats
    an earlier role and text goes.  Turns whose text doesn't end in ``.``,
    ``!`` or ``?`` cost more to keep.  Roles count by their first letter; a
    null or empty role is never kept.  Null ``conv_id`` is a conversation of its
    own.  No rows give no rows.

    Texts pass by one at a time.  While a conversation is planned, some hundred
    bytes are held for each of its turns.
    """
    return _with_plans(turns).mapInArrow(_repaired_turns, TURN)


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (as for
    :func:`repaired_conversations`): its missing turn numbers (``gaps``), faulty
    turns by kind, adjacent roles out of order (``illegal``), the repair's cost
    and audit, and the SHA-256 of its result, ``role:text`` joined by line
    breaks."""
    return _with_plans(turns).mapInArrow(_repaired_hashes, SUMMARY)
