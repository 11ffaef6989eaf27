"""Near-duplicate documents by word shingles.

Every distinct shingle set gets a SetSketch: truncated minima of exponential
variables on an exponentially spaced grid, so that sketches of parts merge by
maximum and registers of similar sets agree. Bands of registers give candidate
pairs, a joint likelihood over all registers drops the unlikely ones, and the
rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.components import components
from gaugeworks.llm.storage import prepare, stored
from gaugeworks.llm.words import Words, blocks, mix, split_words

BANDS = 26
ROWS = 5
GRID = 1.001          # base of the register grid
RATE = 20.0           # rate of the exponential variables
_REGISTERS = BANDS * ROWS
BLOCK_BYTES = 2_000_000
_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(
    0, 2 ** 31, _REGISTERS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_BAND_SEEDS = np.random.Generator(np.random.PCG64(8)).integers(0, 2 ** 64, (BANDS, ROWS), np.uint64)


def shingle_sets(words: Words, size: int):
    """The sorted distinct shingle hashes of each text. A text of fewer than
    ``size`` words is one shingle; one without words has none."""
    grams = words.hash.copy()
    for k in range(1, size):
        grams[:-k] = grams[:-k] * np.uint64(0x9E3779B97F4A7C15) + words.hash[k:]
    grams = mix(grams)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= size:
            yield np.unique(grams[first:last - size + 1])
        elif last > first:
            place = np.arange(1, last - first + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            yield mix((mix(words.hash[first:last]) * place).sum(keepdims=True))
        else:
            yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty shingle set. Registers of a union are the
    larger of its parts' registers."""
    low = shingles.astype(np.uint32)
    smallest = np.full(_REGISTERS, 2 ** 32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(smallest, (low[i:i + 4096] * _MULTIPLIERS).min(axis=1), out=smallest)
    minima = -np.log1p(-(smallest + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(GRID)), 0, 65535).astype(np.uint16)


def likely_jaccard(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sketch pairs (one pair a row), given set sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - above - below
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    possible = grid <= np.minimum(u / (1 - u), (1 - u) / u) + 1e-9
    p = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (GRID - 1) / GRID) / np.log(GRID)
    more, less = p(u - (1 - u) * grid), p(1 - u - u * grid)
    score = above * np.log(more) + below * np.log(less) + same * np.log(np.maximum(1 - more - less, 1e-12))
    return grid[0, np.argmax(np.where(possible, score, -np.inf), axis=1)]


def _sketches(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("registers", pa.binary())])

    def run(batches):
        for batch, texts in blocks(batches):
            out = []
            for s in shingle_sets(split_words(texts), size):
                out.append((len(s), int(s.sum().astype(np.int64)),
                            int(mix(s ^ np.uint64(0xA5A5A5A5)).sum().astype(np.int64)),
                            sketch(s).tobytes() if len(s) else None))
            n, a, b, r = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(r, pa.binary())], schema=schema)
    return run


def _band_keys(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = _matrix(batch.column("registers")).astype(np.uint64)
        keys = mix((mix(registers.reshape(-1, BANDS, ROWS) + _BAND_SEEDS)).sum(axis=2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("node").to_numpy(), BANDS)),
             pa.array(keys.ravel().astype(np.int64))], ["node", "band"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), _REGISTERS)


def _likely(least: float):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                n = [batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")]
                j = likely_jaccard(_matrix(batch.column("r_a")), _matrix(batch.column("r_b")), *n)
                yield batch.select(["a", "b"]).filter(pa.array(j >= least))
    return run


def _full_sets(size: int):
    def run(batches):
        for batch, texts in blocks(batches):
            sets = [s.tobytes() for s in shingle_sets(split_words(texts), size)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])
    return run


def _confirmed(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("s_a"), batch.column("s_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirm(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` of nodes whose full shingle sets are similar enough."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                  F.col("registers").alias(f"r_{c}"))
    share = percent / 100
    least = share - 5 * (share * (1 - share) / _REGISTERS) ** 0.5
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .where(F.least("n_a", "n_b") * 100 >= percent * F.greatest("n_a", "n_b"))
                    .mapInArrow(_likely(least), "a long, b long"), "likely-pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = (texts.join(needed, "node", "left_semi")
            .mapInArrow(_full_sets(size), "node long, shingles binary"))
    return (likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("s_b")), "b")
            .mapInArrow(_confirmed(percent), "a long, b long"))


def _shared_counts(shingles: np.ndarray, owners: np.ndarray, one: np.ndarray, n: int) -> np.ndarray:
    """Shingles that ``one`` set shares with each of ``n`` sets, whose shingles
    lie sorted in ``shingles`` with their owners beside them."""
    low, high = np.searchsorted(shingles, one), np.searchsorted(shingles, one, "right")
    size = high - low
    at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
    return np.bincount(owners[at], minlength=n)


def _linked_parts(percent: int):
    """Links between parts from pairs of blocks of shingle sets; each link once a block pair."""
    def run(batches):
        for batch in batches:
            links = set()
            for left, right in zip(batch.column("x"), batch.column("y")):
                sets = [np.frombuffer(m["shingles"].as_buffer(), np.uint64) for m in right]
                sizes = np.array([len(s) for s in sets])
                parts = np.array([m["part"].as_py() for m in right])
                shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(shingles, kind="stable")
                shingles, owners = shingles[order], owners[order]
                for m in left:
                    one, part = np.frombuffer(m["shingles"].as_buffer(), np.uint64), m["part"].as_py()
                    shared = _shared_counts(shingles, owners, one, len(sets))
                    near = (100 * shared >= percent * (sizes + len(one) - shared)) & (parts != part)
                    links.update((min(part, q), max(part, q)) for q in np.unique(parts[near]).tolist())
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _links_left(members: DataFrame, parts: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between parts that share a band but whose link, if any, was no pivot's.

    Vertices that bands connect form one neighbourhood. Its full sets are dealt
    into blocks of bounded size, and blocks are compared as a whole, so that a
    large neighbourhood costs many tasks, none of them large, and no pair rows.
    """
    apart = stored(members.where("n > 2").join(parts.withColumnRenamed("id", "node"), "node", "left")
                   .select("band", "node", F.coalesce("component_id", "node").alias("part"), "pivot"), "parts")
    split = (apart.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y"))
             .where("x <> y").select("band"))
    apart = apart.join(split, "band", "left_semi")
    near = components(apart.select(F.col("pivot").alias("a"), F.col("node").alias("b")))
    sets = (texts.join(near.select(F.col("id").alias("node")), "node", "left_semi")
            .mapInArrow(_full_sets(size), "node long, shingles binary"))
    sets = stored(apart.select("node", "part").distinct().join(sets, "node")
                  .join(near.select(F.col("id").alias("node"), F.col("component_id").alias("area")), "node"), "sets")
    dealt = sets.groupBy("area").agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).alias("blocks"))
    block = (sets.join(dealt, "area").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
             .groupBy("area", "block").agg(F.collect_list(F.struct("part", "shingles")).alias("x")))
    block = stored(block, "blocks")
    return (block.join(block.select("area", F.col("block").alias("other"), F.col("x").alias("y")), "area")
            .where("block <= other").select("x", "y")
            .mapInArrow(_linked_parts(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest id reachable and ``kept`` marks it. Null or
    wordless texts are linked with nothing. Rows that repeat an id share its
    component; a row without an id has no component and is not kept.

    Equal sets are one vertex however many copies there are. In a band, every
    vertex is first paired with one pivot only; what the confirmed pairs leave
    apart is then compared in blocks, so that no link is lost in large groups
    and their pairs never become rows.
    """
    prepare(docs.sparkSession)
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), "sketches")
    one = (rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
           .agg(F.min("doc_id").alias("node")))
    nodes = stored(rows.join(one, ["set_a", "set_b"]).where("doc_id = node")
                   .dropDuplicates(["set_a", "set_b"]).drop("doc_id"), "shingle-sets")
    bands = nodes.select("node", "registers").mapInArrow(_band_keys, "node long, band long")
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("pivot")).where("n > 1")
    members = stored(bands.join(shared, "band"), "bands")
    texts = (docs.select(F.col("doc_id").alias("node"), "text"))
    first = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirm(first, nodes, texts, shingle_words, percent), "links")

    parts = components(links)
    joined = components(_links_left(members, parts, texts, shingle_words, percent))
    sets = (one.join(parts.withColumnRenamed("id", "node"), "node", "left")
            .select("set_a", "set_b", F.coalesce("component_id", "node").alias("part"))
            .join(joined.select(F.col("id").alias("part"), "component_id"), "part", "left")
            .select("set_a", "set_b", F.coalesce("component_id", "part").alias("component_id")))
    return (rows.drop("registers").join(sets, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
