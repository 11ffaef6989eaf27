"""Conversation repair and the prefix trie against exhaustive search.

All turns here are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import conversation_repair, prefix_trie, turns

SOUND = re.compile(r"(s?(ua)+)?\Z")
TURNS = "conv_id long, turn long, role string, text string, place int, key string"


def every_edit(rows):
    """The cheapest edits, found by trying all with at most two insertions in a row."""
    best = (3 * len(rows), "D" * len(rows))

    def go(i, roles, audit, cost, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and SOUND.match(roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, audit + "I", cost + 2, inserted + 1)
        if i < len(rows):
            initial, gone, cut = rows[i]
            go(i + 1, roles, audit + "D", cost + 3, 0)
            if not gone:
                go(i + 1, roles + initial, audit + "K", cost + cut, 0)
                for role in "ua":
                    go(i + 1, roles + role, audit + "R", cost + 2 + cut, 0)
    go(0, "", "", 0, 0)
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    for _ in range(300):
        rows = [(rng.choice("suuaa "), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 5))]
        cost, edits = conversation_repair.cheapest_edits(rows)
        assert (cost, "".join(e.edit for e in edits.listed())) == every_edit(rows)


def test_equal_hashes_do_not_change_the_order(monkeypatch):
    monkeypatch.setattr(conversation_repair, "_PRIME", 3)
    rng = random.Random(2)
    for _ in range(500):
        a, b = ("".join(rng.choices("DIK", k=rng.randint(0, 9))) for _ in range(2))
        nodes = []
        for text in (a, b):
            node = conversation_repair.Edits()
            for c in text:
                node = conversation_repair.Edits(node, c)
            nodes.append(node)
        assert conversation_repair.comes_first(*nodes) == (a < b)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "Where is it"), (2, 3, "user", "Where is it?"), (2, 4, "assistant", " \t"),
        (3, None, None, None), (3, None, None, None),
        (4, 0, "assistant", "Yes."), (4, 0, "assistant", "Yes."),
        (None, 0, "user", "Nobody's."),
    ]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    found, repaired = conversation_repair.repair_conversations(table)
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KK"),
        (2, 2, 1, 0, 1, 1, 6, "KRD"),
        (3, 0, 2, 0, 0, 1, 6, "DD"),
        (4, 0, 0, 1, 0, 1, 5, "IKD"),
    ]
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
        (2, 1, "user", "Where is it"), (2, 2, "assistant", "Where is it?"),
        (4, 1, "user", ""), (4, 2, "assistant", "Yes."),
    ]
    nothing, left = conversation_repair.repair_conversations(table.where("false"))
    assert nothing.count() == left.count() == 0


def test_totals_of_random_forests():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randint(0, 40)
        parent = [-1 if not i or rng.random() < 0.05 else rng.choice([i - 1, rng.randrange(i), 0]) for i in range(n)]
        values = [(rng.randint(0, 9), 1) for _ in range(n)]
        expected = [list(v) for v in values]
        for i in reversed(range(n)):
            if parent[i] >= 0:
                expected[parent[i]] = [a + b for a, b in zip(expected[parent[i]], expected[i])]
        assert prefix_trie.add_up(parent, values) == expected


@pytest.mark.parametrize("tree_nodes", [1, 7, 50_000])
def test_trie_of_shared_openings(spark, monkeypatch, tree_nodes):
    monkeypatch.setattr(prefix_trie, "CHUNK", 4)
    rng = random.Random(tree_nodes)
    talks = {c: tuple((rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.choice([0, 1, 3, 9])))
             for c in range(80)} | {c: (("user", "same words again"),) * 30 for c in range(80, 110)}
    rows = [(c, i + 1, r or None, t or None) for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    nodes, ends = prefix_trie.prefix_trie(
        spark.createDataFrame([(c,) for c in [*talks, 5, None]], "conv_id long"),
        spark.createDataFrame(rows, "conv_id long, position long, role string, text string"), tree_nodes)
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    saved = {n: (len(m) - 1) * len(n[-1][1].split()) if n else 0 for n, m in members.items()}
    expected = []
    for n, m in members.items():
        below = [x for x in members if x[:len(n)] == n]
        parents = {x[:-1] for x in members if x}
        expected.append((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), sum(len(x) == len(n) + 1 for x in below),
                         sum(x not in parents for x in below), sum(saved[x] for x in below)))
    got = nodes.drop("key", "parent").na.fill(-1).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    last = {(r["conv_id"], r["depth"]) for r in ends.join(nodes.select("key", "depth"), "key").collect()}
    assert last == {(c, len(talk)) for c, talk in talks.items()}


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, position long, role string, text string")
    nodes, ends = prefix_trie.prefix_trie(none, none)
    assert nodes.count() == ends.count() == 0


def test_turns_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(turns, "CHUNK", 3)
    rng = random.Random(6)
    rows = [(c, rng.choice([None, *range(-4, 12)]), rng.choice([None, "user"]), str(rng.randint(0, 3)))
            for c in (1, 2) for _ in range(40)]
    got = turns.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    order = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3])
    assert [tuple(r)[:4] for r in got.orderBy("conv_id", "position").collect()] == sorted(rows, key=order)
    assert sorted(r["position"] for r in got.collect()) == sorted([*range(1, 41)] * 2)


def test_digests_of_ordered_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("g"), "id")
    got = turns.joined_digests(rows, "g", "id", F.col("id").cast("string"), ",").collect()
    assert {r["g"]: r["digest"] for r in got} == {
        g: hashlib.sha256(",".join(map(str, range(g, 1000, 7))).encode()).hexdigest() for g in range(7)}
