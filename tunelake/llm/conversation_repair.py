"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  The cheapest edits that make one are found by dynamic programming
over the turns: each conversation is streamed through one task, sorted by turn, and
carries its state from one Arrow batch to the next.  What it keeps per turn is one
16-bit number, and full blocks of them are compressed, so a conversation of any
length fits in a task.

Turns are never inserted.  Even if an empty turn could complete a pair at a cost of 5, it
would cost less to delete the other turn and a system turn that then stands alone.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, TRUNCATED_COST = 1, 2, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

# What the kept turns end with so far.  A conversation can end at START (empty) or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
PLACE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
LETTERS = "DKR"
BLOCK_TURNS = 1 << 20
EMPTY_DIGEST = hashlib.sha256().hexdigest()

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=None)
def advance(front: tuple, place: int, fault: str) -> tuple[tuple, int, int]:
    """Take one turn: the new front, its added cost, and for each place the way to it.

    A front holds per place (cost above the cheapest, rank), or None where no edits lead.
    The rank orders the edits so far by their letters, which settles equal costs.
    Fronts differ in a few ways only, so nearly every turn finds its answer remembered.
    """
    ways: dict[int, tuple] = {}

    def offer(target: int, cost: int, before: int, letter: str) -> None:
        way = (front[before][0] + cost, front[before][1], letter, before)
        ways[target] = min(ways.get(target, way), way)

    kept_cost = TRUNCATED_COST if fault == "truncated" else 0
    for before in range(4):
        if front[before] is None:
            continue
        offer(before, DELETE_COST, before, "D")
        if fault in ("blank", "duplicate"):
            continue
        if (before, place) in FOLLOWS:
            offer(place, kept_cost, before, "K")
        offer(ASSISTANT if before == USER else USER, kept_cost + REROLE_COST, before, "R")

    least = min(cost for cost, *_ in ways.values())
    ranked = sorted(ways, key=lambda target: ways[target][1:3])
    after = tuple((ways[t][0] - least, ranked.index(t)) if t in ways else None for t in range(4))
    code = sum((way[3] << 2 | LETTERS.index(way[2])) << 4 * target for target, way in ways.items())
    return after, least, code


class Plan:
    """Faults and cheapest edits of one conversation, turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.front = ((0, 0), None, None, None)
        self.cost = self.illegal = self.different = 0
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.previous = self.first = self.last = None
        self.ways, self.blocks = array("H"), []

    def add(self, turn: int, has_turn: bool, place: int, fault: str) -> None:
        self.faults[fault] += 1
        if self.previous is not None:
            self.illegal += self.previous == START or place == SYSTEM or (self.previous, place) not in FOLLOWS
        self.previous = place
        if has_turn:
            self.first = turn if self.first is None else self.first
            self.different += turn != self.last
            self.last = turn
        self.front, added, way = advance(self.front, place, fault)
        self.cost += added
        self.ways.append(way)
        if len(self.ways) == BLOCK_TURNS:
            self.blocks.append(zlib.compress(self.ways.tobytes()))
            self.ways = array("H")

    def edits(self, place: int) -> str:
        """The letters that led to a place, read back from the last turn."""
        letters = []
        for block in [self.ways.tobytes(), *map(zlib.decompress, reversed(self.blocks))]:
            found = bytearray()
            for ways in reversed(array("H", block)):
                way = ways >> 4 * place & 15
                found.append(ord(LETTERS[way & 3]))
                place = way >> 2
            letters.append(found[::-1].decode())
        return "".join(reversed(letters))

    def result(self) -> tuple:
        ends = [(self.front[place], place) for place in (START, ASSISTANT) if self.front[place]]
        (above, _), place = min(ends)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        counts = [self.faults[fault] for fault in ("blank", "duplicate", "truncated")]
        return self.conv_id, gaps, *counts, self.illegal, self.cost + above, self.edits(place)


def _plan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in PLAN.split(", ")]
    plan = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch[name].tolist() for name in ("conv_id", "turn", "has_turn", "place", "fault"))):
            if plan is None or plan.conv_id != conv_id:
                done += [plan.result()] if plan else []
                plan = Plan(conv_id)
            plan.add(*turn)
        yield pd.DataFrame(done, columns=names)
    if plan:
        yield pd.DataFrame([plan.result()], columns=names)


def _turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations with the columns that put them in order."""
    return turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text", F.md5("text").alias("text_key"))


def _in_order(*first: str) -> list[Column]:
    return [F.asc_nulls_first(name) for name in ("conv_id", *first, "turn", "role", "text_key")]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Find each conversation's faults and the cheapest edits that repair it.

    `turns` holds conv_id, turn, role and text; further columns are ignored.  Turns are
    taken in order of `turn` (nulls first), equal ones by role and text.  Returns per
    conversation:

    - gaps: turn numbers missing between the first and the last;
    - blank, duplicate, truncated: turns by their first fault.  They hold only white
      space, repeat the role and text of an earlier turn, or end without . ! or ?;
    - illegal: neighbouring turns whose roles do not follow each other;
    - cost and audit: the edits, one letter per turn.  K keeps it, R gives it the other
      role (user or assistant), D deletes it.  Of equally cheap edits the first by letters wins.

    A null text is blank; a null or unknown role follows nothing.  Rows without a
    conv_id belong to no conversation and are left out.
    """
    place = F.coalesce(*[F.when(F.left("role", F.lit(1)) == letter, place) for letter, place in PLACE_OF.items()], F.lit(START))
    last_character = F.coalesce(F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)), F.lit(""))
    repeated = F.expr("row_number() OVER (PARTITION BY conv_id, role, text_key ORDER BY turn NULLS FIRST) > 1")
    fault = (
        F.when(F.col("last_character") == "", "blank").when(repeated, "duplicate")
        .when(~F.col("last_character").isin(*".!?"), "truncated").otherwise("")
    )
    light = _turns(turns).withColumn("last_character", last_character).drop("text").repartition("conv_id")
    judged = light.select("*", place.alias("place"), fault.alias("fault"))
    return (
        judged.sortWithinPartitions(*_in_order())
        .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.isnotnull("turn").alias("has_turn"), "place", "fault")
        .mapInPandas(_plan_batches, PLAN)
    )


def _repair_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    audit, at, kept, place = "", 0, 0, START
    for batch in batches:
        rows, positions, roles = [], [], []
        for row, (edits, role) in enumerate(zip(batch["audit"], batch["role"])):
            if isinstance(edits, str):  # the plan comes before its conversation's turns
                audit, at, kept, place = edits, 0, 0, START
                continue
            letter, at = audit[at], at + 1
            if letter == "D":
                continue
            if letter == "R":
                role = "assistant" if place == USER else "user"
            place = PLACE_OF[role[0]]
            rows.append(row)
            positions.append(kept)
            roles.append(role)
            kept += 1
        found = batch.iloc[rows]
        yield pd.DataFrame({"conv_id": found["conv_id"], "position": positions, "role": roles, "text": found["text"]})


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the plans of `plan_repairs` keep: conv_id, position from 0, role and text.

    Each conversation's turns come from one task in their order.  Conversations
    whose turns are all deleted have no rows.
    """
    edits = plans.select("conv_id", "audit")
    return (
        _turns(turns)
        .unionByName(edits, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions(F.asc("conv_id"), F.desc_nulls_last("audit"), *_in_order()[1:])
        .select("conv_id", "role", "text", "audit")
        .mapInPandas(_repair_batches, "conv_id long, position long, role string, text string")
    )


def _digest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = digest = None
    for batch in batches:
        done = []
        for conv_id, position, role, text in zip(*(batch[name].tolist() for name in batch)):
            if position == 0:
                done += [(current, digest.hexdigest())] if digest else []
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines; `repaired` must come straight from `repaired_turns`."""
    return repaired.mapInPandas(_digest_batches, "conv_id long, repaired_sha256 string")
