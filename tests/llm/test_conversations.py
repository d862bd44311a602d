"""Conversation repair against a search over all edits; the turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from keyedframe.llm import conversations
from keyedframe.llm.conversations import Conversation, repair_conversations


def searched(rows):
    """The report on sorted (turn, role, text) rows by Dijkstra's search over whole audits."""
    seen, facts, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        visible = re.findall("[^\x20\x09-\x0d]", text)
        faults = [not visible, (role, text) in seen, bool(visible) and visible[-1] not in ".!?"]
        if True in faults:
            counts[faults.index(True)] += 1
        must_go = faults[0] or faults[1]
        facts.append((role, text, must_go, 3 * (faults[2] and not must_go)))
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(facts) and last in ("", "a"):
            break
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(facts):
            own, text, must_go, extra = facts[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, lines))
            if not must_go:
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and last == ""):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, own[:1], (*lines, f"{own}:{text}")))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(rng, most):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["a.", "b", "", "c!", " ", "d?", "e. ", "f.", "g.", "h."]
    rows = [(rng.choice([None, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, most))]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))


def test_repairs_are_the_cheapest_and_first(monkeypatch):
    rng = random.Random(1)
    for n in range(6000):
        monkeypatch.setattr(conversations, "SETTLED", (1, 3, 4096)[n % 3])
        rows, seen, own = made_up(rng, 9), set(), Conversation("1")
        for turn, role, text in rows:
            own.add(turn, role, text, (role, text) in seen)
            seen.add((role, text))
        assert own.result()[1:] == searched(rows), rows


def test_hash_collisions_are_noticed(monkeypatch):
    monkeypatch.setattr(conversations, "PRIME", 7)
    test_repairs_are_the_cheapest_and_first(monkeypatch)


def test_tables_of_conversations(spark):
    rng = random.Random(3)
    made = {conv_id: made_up(rng, 30) for conv_id in [None, *range(1, 60)]}
    rows = [(conv_id, *row, 5) for conv_id, turns in made.items() for row in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, again long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert found == {conv_id: searched(turns) for conv_id, turns in made.items() if turns}
    ids = spark.createDataFrame([(1,), (1,), (1000,)], "conv_id long")
    named = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    assert named == {1: searched(made[1]), 1000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert repair_conversations(turns.limit(0)).count() == 0
    nulls = spark.createDataFrame([(1, None, None, None)], turns.drop("again").schema)
    assert repair_conversations(nulls).first()["audit"] == "D"
