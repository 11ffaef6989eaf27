"""A trie of the openings that conversations share, with totals for each subtree.

A node is a distinct sequence of first turns. Totals run up the tree of parents:
Spark cuts it into connected trees that fit a task, and each of these is divided at
its centroid again and again, so that a total is added to few nodes even where the
tree is a long chain.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.storage import prepare, stored
from gaugeworks.llm.turns import CHUNK, earlier

TREE_NODES = 50_000         # conversation turns below a node that one task may take
ROOT = "0.0"
_WORD = r"[^\x20\x09-\x0D]+"
_TOTALS = ("leaves", "saved")


def add_up(parent: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """Totals of ``values`` over the subtree of every node of a forest.

    ``parent`` holds each node's parent, -1 for a top, and parents come first.
    A component is split at its centroid; when the parts below are added up, the
    centroid's total goes to every node between it and the component's top."""
    size, below = [1] * len(parent), [[] for _ in parent]
    for node in range(len(parent) - 1, -1, -1):
        if parent[node] >= 0:
            size[parent[node]] += size[node]
            below[parent[node]].append(node)
    split, cuts = [False] * len(parent), []
    open_tops = [(node, None) for node, p in enumerate(parent) if p < 0]
    while open_tops:
        top, owner = open_tops.pop()
        centroid, half = top, size[top] / 2
        while heavy := next((c for c in below[centroid] if size[c] > half and not split[c]), None):
            centroid = heavy
        cut = len(cuts)
        cuts.append((centroid, top, owner))
        node, gone = centroid, size[centroid]
        while node != top:
            node = parent[node]
            size[node] -= gone
        open_tops += [(c, (cut, True)) for c in below[centroid] if size[c] and not split[c]]
        split[centroid], size[centroid] = True, 0
        if centroid != top:
            open_tops.append((top, (cut, False)))
    width = range(len(values[0]) if values else 0)
    sums = [[0 for _ in width] for _ in parent]
    lower = [list(values[centroid]) for centroid, _, _ in cuts]
    upper = [[0 for _ in width] for _ in cuts]
    for cut in range(len(cuts) - 1, -1, -1):
        centroid, top, owner = cuts[cut]
        node = centroid
        while True:
            for i in width:
                sums[node][i] += lower[cut][i]
            if node == top:
                break
            node = parent[node]
        if owner is not None:
            part = lower if owner[1] else upper
            for i in width:
                part[owner[0]][i] += lower[cut][i] + upper[cut][i]
    return sums


def _totals(nodes: DataFrame) -> DataFrame:
    """``key`` and its subtree's totals within each ``tree`` of ``nodes``."""
    ordered = (nodes.select("tree", "key", "parent", "depth", *_TOTALS).repartition("tree")
               .sortWithinPartitions("tree", "depth").drop("depth"))

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, tree in groupby(rows, itemgetter(0)):
            _, keys, parents, *values = zip(*tree)
            place = {key: i for i, key in enumerate(keys)}
            sums = add_up([place.get(p, -1) for p in parents], list(zip(*values)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), *(pa.array(c, pa.int64()) for c in zip(*sums))], ["key", *_TOTALS])
    return ordered.mapInArrow(run, "key string, leaves long, saved long")


def _with_below(nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """``nodes`` whose values include ``totals(parent, ...)`` of trees that hang from them."""
    hanging = totals.groupBy("parent").agg(*(F.sum(c).alias(f"more_{c}") for c in _TOTALS))
    joined = nodes.join(hanging.withColumnRenamed("parent", "key"), "key", "left")
    return joined.select(*(c for c in nodes.columns if c not in _TOTALS),
                         *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in _TOTALS))


def _roll_up(nodes: DataFrame) -> DataFrame:
    """Totals of every node from ``key, parent, tree, small, depth`` and its own values.

    Nothing hangs from a small tree. The other trees are few: their sums are added
    up along the tree that they form, then within each."""
    small = stored(_totals(nodes.where("small")), "small-trees")
    tops = nodes.where("key = tree").select("key", "parent", "small", "depth")
    large = stored(_with_below(nodes.where("not small"), small.join(tops.where("small"), "key")), "large-trees")
    tree_of = large.select(F.col("key").alias("parent"), F.col("tree").alias("above"))
    sums = (large.groupBy(F.col("tree").alias("key")).agg(*(F.sum(c).alias(c) for c in _TOTALS))
            .join(tops, "key").join(tree_of, "parent", "left"))
    whole = _totals(sums.select(F.lit("").alias("tree"), "key", F.col("above").alias("parent"), "depth", *_TOTALS))
    return small.unionByName(_totals(_with_below(large, whole.join(tops, "key"))))


def _steps(turns: DataFrame) -> DataFrame:
    """Each turn with the ``key`` of the opening that ends in it and that of its ``parent``.

    A key combines 128 hash bits of every turn so far. Long conversations are
    combined in chunks."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    chunk = F.floor((F.col("position") - 1) / CHUNK).alias("chunk")
    steps = stored(turns.select(
        "conv_id", "position", chunk, F.xxhash64("position", *said).alias("a"),
        F.xxhash64(F.lit("second"), *said, "position").alias("b"),
        F.regexp_count(said[1], F.lit(_WORD)).cast("long").alias("words")), "steps")
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("position")
    before = (steps.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"), *(F.bit_xor(c).alias(c) for c in "ab"))
              .select("conv_id", "chunk", F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"),
                      *(F.coalesce(F.bit_xor(c).over(earlier("conv_id", "chunk")), F.lit(0)).alias(f"{c}0") for c in "ab")))
    run = (steps.select("*", *(F.bit_xor(c).over(so_far).alias(f"{c}1") for c in "ab"))
           .join(before, ["conv_id", "chunk"]))
    now = [F.col(f"{c}0").bitwiseXOR(F.col(f"{c}1")) for c in "ab"]
    return run.select("conv_id", F.col("position").alias("depth"), "words", "turns", F.concat_ws(".", *now).alias("key"),
                      F.concat_ws(".", *(x.bitwiseXOR(F.col(c)) for x, c in zip(now, "ab"))).alias("parent"))


def prefix_trie(conversations: DataFrame, turns: DataFrame, tree_nodes: int = TREE_NODES) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``conversations`` lists every ``conv_id``, also of those without turns; ``turns``
    has ``conv_id, position, role, text`` with positions counted from 1 without gaps.
    A node has its ``key`` and ``parent`` (the root has none), ``conv_id`` (the
    smallest conversation through it), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, and over its subtree ``n_leaves`` and ``saved_tokens``: the words
    that need not be read again when shared openings are read once. The second table
    has ``conv_id`` and ``key``.

    Null roles and texts count as empty. Rows without ``conv_id`` are left out, and
    ids may repeat in ``conversations``. No conversations give no nodes.
    """
    prepare(turns.sparkSession)
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    steps = stored(_steps(turns.where("conv_id is not null")), "openings")
    nodes = steps.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.sum(F.expr("turns - depth + 1")).alias("weight"),
        F.max("words").alias("words"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("key"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("parent"),
        "n_convs", F.lit(None).cast("long").alias("weight"), F.lit(0).cast("long").alias("words"))
    nodes = stored(nodes.unionByName(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "nodes-with-children")

    # Nodes of one band that are connected form a chain, or whole subtrees in band 0;
    # either has fewer nodes than a band is wide.
    total = steps.count()
    band = F.floor(F.col("weight") / max(tree_nodes, int((2 * total) ** 0.5))).alias("band")
    placed = steps.select("key", F.col("conv_id").alias("through")).join(
        nodes.select("key", "conv_id", "depth", band), "key")
    tree = F.first("key").over(Window.partitionBy("through", "band").orderBy("depth"))
    trees = (placed.withColumn("tree", tree).where("through = conv_id")
             .select("key", "tree", (F.col("band") == 0).alias("small")))
    values = nodes.select("key", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    forest = stored(values.join(trees, "key", "left").select(
        "key", "parent", "depth", F.coalesce("tree", "key").alias("tree"), F.coalesce("small", F.lit(False)).alias("small"),
        *_TOTALS), "forest")

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.drop("weight", "words").join(_roll_up(forest), "key").join(parents, "parent", "left")
             .select("key", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                     F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")))
    ends = ids.join(steps.where("depth = turns").select("conv_id", "key"), "conv_id", "left").fillna(ROOT, ["key"])
    return found, ends
