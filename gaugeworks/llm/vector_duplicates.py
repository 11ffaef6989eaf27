"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors of a label by a string of random hyperplane hashes
and compares every vector with a window of its predecessors. A label that fits in
the window takes one pass; larger ones take more as they grow, and go on until new
passes join nothing. Verified links of all passes together give the components;
inside them, links are counted exactly with tiled matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.components import components
from gaugeworks.llm.storage import prepare, stored
from gaugeworks.llm.top_k import usable_vectors

WINDOW = 1024
_BITS = 60
_ROW_BITS = 33        # of monotonically_increasing_id, below the partition


def _rows(column: pa.Array) -> np.ndarray:
    """Equally long vectors as a matrix."""
    first, last = column.offsets[0].as_py(), column.offsets[-1].as_py()
    return column.values.slice(first, last - first).to_numpy().reshape(len(column), -1)


def _same_width(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    width = np.diff(batch.column("x").offsets.to_numpy())
    return [batch.take(pa.array(np.flatnonzero(width == w))) for w in np.unique(width)]


def _keys(turn: int):
    def run(batches):
        for batch in batches:
            for part in _same_width(batch):
                x, passes = _rows(part.column("x")), part.column("passes").to_numpy()
                width = x.shape[1]
                for p in range(passes.max()):
                    own = np.flatnonzero(passes > p)
                    planes = np.random.Generator(np.random.PCG64([turn, p, width])).normal(size=(width, _BITS))
                    key = (x[own] @ planes > 0) @ (1 << np.arange(_BITS, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("node").take(pa.array(own)), part.column("label").take(pa.array(own)),
                         *(pa.array(np.full(len(own), v, np.int32)) for v in (width, p)), pa.array(key)],
                        ["node", "label", "width", "pass", "key"])
    return run


def _groups(linked: np.ndarray) -> np.ndarray:
    """Smallest index that links reach from each of these vectors."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, label[None, :], len(label)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def _window_links(least: float):
    """Links that span the groups found in each window of sorted vectors."""
    def run(batches):
        before = {}
        for batch in batches:
            for part in _same_width(batch):
                for i in range(0, len(part), WINDOW // 2):
                    new = part.slice(i, WINDOW // 2)
                    x, node, of = _rows(new.column("x")), new.column("node").to_numpy(), new.column("label").to_numpy()
                    if x.shape[1] in before:
                        x, node, of = (np.concatenate(c) for c in zip(before[x.shape[1]], (x, node, of)))
                    linked = (x @ x.T >= least) & (of[:, None] == of[None, :])
                    group = _groups(linked)
                    a, b = node[group], node
                    yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
                    before[x.shape[1]] = x[-WINDOW:], node[-WINDOW:], of[-WINDOW:]
    return run


def _links(vectors: DataFrame, turn: int, least: float) -> DataFrame:
    """Links found in the ``passes`` of each of ``vectors(node, label, x, passes)``.

    The order of all passes is cut into blocks, each with the ``WINDOW`` vectors
    before it, so that no window ends at a block's edge.
    """
    order = ["pass", "label", "width", "key", "node"]
    ordered = stored(vectors.select("node", "label", "x", "passes").mapInArrow(
        _keys(turn), "node long, label long, width int, pass int, key long")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("node", F.monotonically_increasing_id().alias("at")), "vector-order")
    part = F.shiftright("at", _ROW_BITS).cast("int")
    sizes = {r["part"]: r["count"] for r in ordered.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0] + [sizes.get(k, 0) for k in range(max(sizes, default=0))]).tolist()
    place = F.element_at(F.array(*map(F.lit, before)), part + 1) + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)
    tasks = 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = max(WINDOW, sum(sizes.values()) // tasks)
    block = lambda at: F.floor(at / span)
    return (ordered.select("node", place.alias("place"))
            .withColumn("block", F.explode(F.sequence(block(F.col("place")), block(F.col("place") + WINDOW))))
            .join(vectors.select("node", "label", "x"), "node")
            .repartition("block").sortWithinPartitions("block", "place").select("node", "label", "x")
            .mapInArrow(_window_links(least), "a long, b long"))


def _linked_groups(vectors: DataFrame, least: float) -> DataFrame:
    """``id, component_id`` of the linked ones of ``vectors(node, label, x)``.

    Where unlinked vectors have a cosine of 0.5, two hashes of them agree with chance
    2/3, and those of a link at 0.93 with 0.88. A link then shares a window of one pass
    with chance (n / WINDOW) ** -0.315, so the passes here leave out one in a thousand.
    Denser labels need more, which shows in links that further passes still find.
    """
    large = stored(vectors.groupBy("label", F.size("x").alias("width")).count().where(F.col("count") > WINDOW)
                   .select("label", "width", F.ceil(np.log(1000) * F.pow(F.col("count") / WINDOW, F.lit(0.315)))
                           .cast("int").alias("passes")), "large-labels")
    dealt = vectors.withColumn("width", F.size("x")).join(F.broadcast(large), ["label", "width"], "left")
    found = components(_links(dealt.withColumn("passes", F.coalesce("passes", F.lit(1))), 0, least))
    turn, dealt = 1, dealt.where("passes is not null")
    while not large.isEmpty():
        of = lambda end: found.select(F.col("id").alias(end), F.col("component_id").alias(f"of_{end}"))
        new = stored(_links(dealt, turn, least).distinct().join(of("a"), "a", "left").join(of("b"), "b", "left")
                     .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
                     .where("a <> b"), "new-links")
        if new.isEmpty():
            break
        found = components(found.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(new))
        turn += 1
    return found


def _tile_counts(least: float):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                x, y = (np.array([m["x"] for m in row[s]]) for s in ("left", "right"))
                copies = np.array([m["copies"] for m in row["right"]])
                node = np.array([m["node"] for m in row["left"]])
                linked = (x @ y.T >= least) & (node[:, None] != np.array([m["node"] for m in row["right"]])[None, :])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(linked @ copies)], ["node", "n"])
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id,
    embedding, label)``.

    Vectors of one label are linked when their cosine is at least ``least``.
    ``n_links`` counts the other ids linked directly and ``component_id`` is the
    smallest id reachable. Vectors without a label, a length or only finite
    components are linked with nothing. Rows that repeat an id share its result
    (its first vector counts); a row without an id has no component.

    Equal vectors are one vertex. A link is missed only if in every pass other
    vectors push its ends more than ``WINDOW`` places apart and no other links join
    them, which cannot happen in labels of up to ``WINDOW`` vectors.
    """
    prepare(vectors.sparkSession)
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    usable = (usable_vectors(vectors.where("label is not null"), ("label",))
              .withColumn("length", length).where("length > 0")
              .withColumn("x", F.transform("x", lambda v: v / F.col("length"))).drop("length"))
    usable = stored(usable.withColumn("key", F.xxhash64("label", "x")), "vectors")
    one = stored(usable.groupBy("key").agg(F.min(F.struct("vec_id", "x", "label")).alias("v"), F.count("*").alias("copies"))
                 .select("key", F.col("v.vec_id").alias("node"), "v.x", F.col("v.label").cast("long").alias("label"), "copies"),
                 "distinct-vectors")
    found = _linked_groups(one.select("node", "label", "x"), least)

    inside = stored(one.join(found.withColumnRenamed("id", "node"), "node"), "linked-vectors")
    dealt = inside.groupBy("component_id").agg(F.ceil(F.count("*") / WINDOW).alias("blocks"))
    block = stored(inside.join(dealt, "component_id")
                   .groupBy("component_id", F.expr("pmod(xxhash64(node), blocks)").alias("block"))
                   .agg(F.collect_list(F.struct("node", "copies", "x")).alias("left")), "blocks")
    counts = (block.join(block.select("component_id", F.col("left").alias("right")), "component_id")
              .select("left", "right").mapInArrow(_tile_counts(least), "node long, n long")
              .groupBy("node").agg(F.sum("n").alias("n")))
    results = (one.select("key", "node", "copies").join(counts, "node", "left").join(
        found.withColumnRenamed("id", "node"), "node", "left")
        .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "node").alias("component_id")))
    by_id = usable.select("vec_id", "key").join(results, "key").drop("key")
    return (vectors.select("vec_id").join(by_id, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
