"""Conversation repair against a search through all edits, inserted turns included."""

from __future__ import annotations

import hashlib
import heapq
import random

from tunelake.llm import conversation_repair
from tunelake.llm.conversation_repair import EMPTY_DIGEST, conversation_digests, plan_repairs, repaired_turns

NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen = set()
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        yield "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))


def cheapest_edits(turns):
    """Try all edits in order of cost and letters."""
    found, queue, fault = set(), [(0, "", 0, "", ())], list(faults(turns))
    while queue:
        cost, edits, at, last, kept = heapq.heappop(queue)
        if (at, last) in found:
            continue
        found.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, kept
        ways = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last, kept))
            if fault[at] not in ("blank", "duplicate"):
                extra = 5 * (fault[at] == "truncated")
                ways += [(extra, "K", at + 1, role or " ", text)]
                ways += [(extra + 1, "R", at + 1, role, text) for role in ("user", "assistant")]
        for extra, letter, after, role, text in ways:
            if role[:1] in NEXT_ROLES[last]:
                heapq.heappush(queue, (cost + extra, edits + letter, after, role[0], (*kept, f"{role}:{text}")))


def made_up_conversations():
    """Invented chat turns with every fault, made up for this test."""
    rng = random.Random(6)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Yes.", "No!", "Why", " \n", "", None]
    talks = {}
    for conv_id in range(150):
        count = rng.randint(1, 9)
        talks[conv_id] = [
            (i + rng.randint(0, 1) * 10, rng.choice(roles), rng.choice([*texts, *[f"Line {i}. "] * 6])) for i in range(count)
        ]
    talks[150] = [(None, "user", "Undated."), (None, "assistant", "Answer."), (3, "user", "Again?"), (3, "user", "Again?")]
    return talks


def in_order(turns):
    def key(turn):
        number, role, text = turn
        digest = None if text is None else hashlib.md5(text.encode()).hexdigest()
        return number is not None, number or 0, role is not None, role or "", digest is not None, digest or ""

    return sorted(turns, key=key)


def test_cheapest_edits_of_small_conversations(spark):
    talks = made_up_conversations()
    rows = [(conv_id, *turn, "x") for conv_id, turns in talks.items() for turn in turns] + [(None, 1, "user", "Lost.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(7)
    plans = plan_repairs(turns).cache()
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_digests(repaired_turns(turns, plans)).collect()}
    got = {r["conv_id"]: r for r in plans.collect()}
    assert set(got) == set(talks)
    for conv_id, talk in talks.items():
        talk = in_order(talk)
        cost, edits, kept = cheapest_edits(talk)
        found = list(faults(talk))
        pairs = [f"{(a[1] or ' ')[0]}{(b[1] or ' ')[0]}" for a, b in zip(talk, talk[1:])]
        numbers = {turn for turn, *_ in talk if turn is not None}
        expected = (
            conv_id, max(numbers) - min(numbers) + 1 - len(numbers), *map(found.count, ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, edits,
        )
        assert tuple(got[conv_id]) == expected
        assert digests.get(conv_id, EMPTY_DIGEST) == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_long_conversation_keeps_compressed_blocks(monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 100)
    places = random.Random(5).choices(range(4), k=1050)
    whole, cut = conversation_repair.Plan(1), conversation_repair.Plan(1)
    for turn, place in enumerate(places):
        cut.add(turn, True, place, "")
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 1 << 20)
    for turn, place in enumerate(places):
        whole.add(turn, True, place, "")
    assert len(cut.blocks) == 10
    assert cut.result() == whole.result()


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = plan_repairs(turns)
    assert plans.count() == 0
    assert conversation_digests(repaired_turns(turns, plans)).count() == 0
