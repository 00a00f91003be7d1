"""Repairs against a search through all edits, over turns made up for the test."""

import hashlib
import heapq
import random
import re

from quarry.llm.conversation_repair import repair_summaries, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, n string"
RIGHT = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def _best(turns):
    """Cost, audit and result, trying cheaper edits first, then smaller audits."""
    seen, faults = set(), []
    for role, text in turns:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        faults.append("gone" if not end or (role, text) in seen else "" if end in ".!?" else "broken off")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and RIGHT.fullmatch(roles):
            return cost, audit, out
        if (i, roles[:2], roles[-1:]) in done:
            continue
        done.add((i, roles[:2], roles[-1:]))
        ways = [(3, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            queue_cost = 3 if faults[i] else 0
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, roles, out))
            if faults[i] != "gone":
                ways.append((queue_cost, "K", i + 1, role, text))
                ways += [(queue_cost + 3, "R", i + 1, new, text) for new in ("user", "assistant")]
        for more, letter, after, role, text in ways:
            if role and BEGUN.fullmatch(roles + role[0]):
                heapq.heappush(queue, (cost + more, audit + letter, after, roles + role[0], (*out, (role, text))))


def _conversations():
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Well", " \n", None, "Où?", "A.", "B.", "C."]
    made = {i: [(rng.choice(roles[: rng.choice([2, 3, 6])]), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for i in range(300)}
    made[300] = [(rng.choice(roles[:2]), f"{i}.") for i in range(700)]
    return made


def test_cheapest_repairs(spark):
    made = _conversations()
    rows = [(conv, turn, *said, "x", "y") for conv, turns in made.items() for turn, said in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    summaries = {r.conv_id: r for r in repair_summaries(turns).collect()}
    repaired = {}
    for r in sorted(repaired_conversations(turns).collect(), key=lambda r: (r.conv_id, r.turn)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, said in made.items():
        cost, audit, out = _best(said)
        got = summaries[conv]
        assert (got.cost, got.audit, repaired.get(conv, [])) == (cost, audit, list(out))
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_counts_of_faults(spark):
    rows = [
        (1, None, "user", "Hi.", "", ""), (1, 2, "user", "Hi.", "", ""), (1, 5, "assistant", "So", "", ""),
        (1, 5, "assistant", "", "", ""), (None, None, "user", None, "", ""),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r)[1:6] for r in repair_summaries(turns).collect()}
    # Turn numbers 2 and 5 leave two gaps; blank, duplicate, truncated and
    # illegal neighbours (user after user, assistant after assistant) follow.
    assert got == {1: (2, 1, 1, 1, 2), None: (0, 1, 0, 0, 0)}
    assert repair_summaries(turns.limit(0)).collect() == []
