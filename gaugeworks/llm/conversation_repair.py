"""Repairing conversations with the cheapest edits of their turns.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, given another role, deleted or
inserted. For each state of the conversation so far, the cheapest edits are carried
from turn to turn; of equally cheap ones, those first in alphabetical order.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.storage import prepare, stored
from gaugeworks.llm.turns import number_turns

_SPACE = r"[\x20\x09-\x0D]"
_PRIME, _BASE = 2 ** 61 - 1, 1_000_003
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_REROLED = (USER, USER, ASSISTANT, USER)        # the only state that a user or assistant turn may lead to
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}
RESULT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "edits array<struct<position:long,role:string>>")


class Edits:
    """A sequence of edits, linked to the one that it extends.

    Sequences share their beginnings. ``up[k]`` is this one without its last
    ``2 ** k`` edits, and ``hash`` stands for all of them."""

    __slots__ = ("edit", "role", "length", "hash", "up")

    def __init__(self, before: Edits | None = None, edit: str = "", role: str | None = None):
        self.edit, self.role = edit, role
        if before is None:
            self.length, self.hash, self.up = 0, 0, []
            return
        self.length, self.hash = before.length + 1, (before.hash * _BASE + ord(edit)) % _PRIME
        self.up, k = [before], 0
        while k < len(self.up[k].up):
            self.up.append(self.up[k].up[k])
            k += 1

    def first(self, length: int) -> Edits:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def listed(self) -> list[Edits]:
        node, out = self, []
        while node.length:
            out.append(node)
            node = node.up[0]
        return out[::-1]


def _equal(a: Edits, b: Edits) -> bool:
    while a is not b and a.length:
        if a.edit != b.edit:
            return False
        a, b = a.up[0], b.up[0]
    return True


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the initials of ``a`` precede those of ``b`` alphabetically.

    Their longest common beginning is found by hashes and then checked edit by
    edit; once checked, both share it, so that it is never walked again."""
    n = min(a.length, b.length)
    x, y = a.first(n), b.first(n)
    if x.hash == y.hash and _equal(x, y):
        return a.length < b.length
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    if x.edit == y.edit or not _equal(x.up[0], y.up[0]):        # two beginnings with one hash
        return [e.edit for e in a.listed()] < [e.edit for e in b.listed()]
    y.up[0] = x.up[0]
    return x.edit < y.edit


class _Best:
    """The cheapest way into each state."""

    def __init__(self):
        self.ways = [None] * 4

    def offer(self, state: int, cost: int, before: Edits, edit: str, role: str | None = None) -> None:
        known = self.ways[state]
        if known is None or cost < known[0]:
            self.ways[state] = cost, before, edit, role
        elif cost == known[0] and comes_first(Edits(before, edit), Edits(known[1], known[2])):
            self.ways[state] = cost, before, edit, role

    def linked(self) -> list[tuple[int, Edits] | None]:
        return [w and (w[0], Edits(*w[1:])) for w in self.ways]


def _with_inserts(ways: list) -> list:
    """``ways`` after any useful insertions: at most a user and an assistant turn."""
    for state, origins in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
        for origin in origins:
            if ways[origin]:
                cost, edits = ways[origin][0] + 2, ways[origin][1]
                known = ways[state]
                if known is None or cost <= known[0]:
                    longer = Edits(edits, "I", _ROLE[state])
                    if known is None or cost < known[0] or comes_first(longer, known[1]):
                        ways[state] = cost, longer
    return ways


def cheapest_edits(turns) -> tuple[int, Edits]:
    """Cost and edits that make ``turns`` a sound conversation.

    Each turn is ``(role initial, must go, is truncated)``. Keeping costs nothing,
    another role 2, deleting 3 and inserting 2; a truncated turn that stays adds 1."""
    ways = [(0, Edits()), None, None, None]
    for initial, must_go, truncated in turns:
        best = _Best()
        for state, way in enumerate(_with_inserts(ways)):
            if way is None:
                continue
            cost, edits = way
            best.offer(state, cost + 3, edits, "D")
            if not must_go:
                after = _REROLED[state]
                best.offer(after, cost + 2 + truncated, edits, "R", _ROLE[after])
                if (state, initial) in _NEXT:
                    best.offer(_NEXT[state, initial], cost + truncated, edits, "K")
        ways = best.linked()
    ways = _with_inserts(ways)
    ends = [ways[state] for state in (START, ASSISTANT) if ways[state]]
    if len(ends) == 2 and ends[0][0] == ends[1][0]:
        return ends[0] if comes_first(ends[0][1], ends[1][1]) else ends[1]
    return min(ends, key=itemgetter(0))


def _repair(conv_id, rows) -> tuple:
    """One conversation's faults and edits from ``(turn, initial, blank, truncated, digest)`` rows."""
    seen, faults, illegal, numbers, last = set(), [0, 0, 0], 0, [], None

    def judged():
        nonlocal illegal, last
        for turn, initial, blank, truncated, digest in rows:
            if turn is not None:
                numbers[:] = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            illegal += last is not None and last + initial not in _LEGAL
            last = initial
            repeated = not blank and digest in seen
            seen.add(digest)
            truncated = truncated and not blank and not repeated
            for i, fault in enumerate((blank, repeated, truncated)):
                faults[i] += fault
            yield initial, blank or repeated, truncated
    cost, edits = cheapest_edits(judged())
    kept, position = [], 0
    audit = edits.listed()
    for e in audit:
        position += e.edit != "I"
        if e.edit != "D":
            kept.append({"position": None if e.edit == "I" else position, "role": e.role})
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return conv_id, gaps, *faults, illegal, cost, "".join(e.edit for e in audit), kept


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of each conversation, and its repaired turns.

    The first table has ``conv_id``, ``gaps`` (missing turn numbers), the turns that
    are ``blank``, ``duplicate`` (same role and text earlier) or ``truncated`` (no
    mark at the end), ``illegal`` successions of roles, ``cost`` and ``audit``, the
    initials of the edits: Keep, Rerole, Delete, Insert. Blank and duplicate turns
    must go. The second has ``conv_id, position, role, text``, inserted texts being
    empty; a conversation with nothing left has no rows there.

    Nulls in role and text count as empty, turns without a number come first, equal
    numbers are ordered by role and text, and rows without ``conv_id`` are left out.
    Other columns are not read. A conversation's texts are never held together.
    """
    prepare(turns.sparkSession)
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    numbered = stored(number_turns(turns.select("conv_id", "turn", empty("role"), empty("text"))), "turns")
    end = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){_SPACE}*\z", 1)
    light = numbered.select(
        "conv_id", "position", "turn", F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("truncated"),
        F.unhex(F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)).alias("digest"))
    light = light.repartition("conv_id").sortWithinPartitions("conv_id", "position").drop("position")
    schema = RESULT.format(id=turns.schema["conv_id"].dataType.simpleString())

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for conv_id, group in groupby(rows, itemgetter(0)):
            done.append(_repair(conv_id, map(itemgetter(1, 2, 3, 4, 5), group)))
            if len(done) == 1000:
                yield _batch(done)
                done = []
        if done:
            yield _batch(done)

    def _batch(done):
        edits = pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())]))
        kinds = [None, *[pa.int64()] * 6, pa.string(), edits]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)],
                                          [f.split()[0] for f in schema.split(", ")])
    found = stored(light.mapInArrow(run, schema), "repairs")
    edits = found.select("conv_id", F.posexplode("edits").alias("place", "e")).select(
        "conv_id", (F.col("place") + 1).alias("place"), "e.position", F.col("e.role").alias("new_role"))
    repaired = edits.join(numbered.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
    return found.drop("edits"), repaired.select("conv_id", F.col("place").alias("position"),
                                                F.coalesce("new_role", "role").alias("role"), empty("text"))
