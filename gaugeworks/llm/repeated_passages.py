"""Passages that occur more than once in a corpus, byte by byte.

Suffixes are compared by their first ``length`` bytes, as everything beyond is
irrelevant here, and only where a repetition is possible: every string of that
length has a smallest inner piece, and strings that are equal share it. Strings
with one piece meet in a family of sorted indexes. A new batch is sorted, scanned
against the levels there are, and levels of equal size merge. Where a piece is so
common that its strings would crowd one task, their hashes are dealt out instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.storage import prepare, stored
from gaugeworks.llm.words import blocks, mix

PIECE = 64            # bytes of the pieces whose smallest hash stands for a string
MOST = 1 << 18        # strings with one piece that meet in one task
_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_BASE, -1, 2 ** 64)
_VALUE = np.random.Generator(np.random.PCG64(3)).integers(0, 2 ** 64, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers.get(base, ())) < size:
        out = np.full(1 << size.bit_length(), base, np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:size]


def string_hashes(data: np.ndarray, size: int, at: np.ndarray | None = None, sums: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes that start everywhere, or only ``at`` some places."""
    sums = running_sums(data) if sums is None else sums
    inverse = _power(_INVERSE, len(data) + 1)
    if at is None:
        return mix((sums[size:] - sums[:-size]) * inverse[:len(data) - size + 1])
    return mix((sums[at + size] - sums[at]) * inverse[at])


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def strings_by_piece(data: np.ndarray, length: int):
    """Runs of string starts with one smallest piece: first and last start, the
    piece's hash, and whether it occurs more than once in the run."""
    hashes = string_hashes(data, PIECE)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    place = (_window_minimum(ranked, length - PIECE + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    piece = hashes[place]
    first = np.concatenate([[0], np.flatnonzero(piece[1:] != piece[:-1]) + 1])
    last = np.append(first[1:], len(piece)) - 1
    return first, last, piece[first], place[first] != place[last]


def _runs(length: int):
    def run(batches):
        for batch, texts in blocks(batches):
            key, out = batch.column("key").to_numpy(), []
            for k, text in zip(key, texts):
                if text and len(text) >= length:
                    first, last, piece, again = strings_by_piece(np.frombuffer(text, np.uint8), length)
                    out.append((np.full(len(first), k), first, last, piece.astype(np.int64), again))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["key", "first", "last", "piece", "again"])
    return run


def _cut(length: int):
    def run(batches):
        for batch, texts in blocks(batches):
            for key, text, runs in zip(batch.column("key").to_pylist(), texts, batch.column("runs")):
                rows = runs.values
                first, last = (rows.field(c).to_numpy() for c in ("first", "last"))
                yield pa.RecordBatch.from_arrays(
                    [rows.field("piece"), pa.array(np.full(len(rows), key)), rows.field("first"),
                     pa.array([text[a:b + length] for a, b in zip(first, last)], pa.binary())],
                    ["piece", "key", "first", "part"])
    return run


class IndexFamily:
    """Sorted levels of string hashes with the place of one occurrence each."""

    def __init__(self):
        self.levels: list[list[np.ndarray]] = []

    def add(self, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Take in a batch. Returns places (rows of ``places``) of strings that now
        have another occurrence, each place at least once over all calls."""
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        same = hashes[1:] == hashes[:-1]
        repeated = np.append(same, False) | np.append(False, same)
        found = []
        for known, known_places, reported in self.levels:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            repeated |= hit
            old = np.unique(at[hit])
            old = old[~reported[old]]
            found.append(known_places[old])
            reported[old] = True
        found.append(places[repeated])
        new = np.append(True, ~same)
        self._merge([hashes[new], places[new], repeated[new]])
        return np.concatenate(found)

    def _merge(self, level: list[np.ndarray]) -> None:
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            joined = [np.concatenate(c) for c in zip(self.levels.pop(), level)]
            order = np.argsort(joined[0], kind="stable")
            level = [c[order] for c in joined]
        self.levels.append(level)


def _joined(places: np.ndarray, length: int) -> pa.RecordBatch:
    """Places (key, start) as covered stretches (key, start, end)."""
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    new = np.ones(len(places), bool)
    new[1:] = (places[1:, 0] != places[:-1, 0]) | (places[1:, 1] > places[:-1, 1] + length)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places))[:len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(places[first, 0]), pa.array(places[first, 1]), pa.array(places[last, 1] + length)],
        ["key", "start", "end"])


def _repeated(length: int):
    def run(batches):
        family, piece = IndexFamily(), None
        for batch, parts in blocks(batches, "part"):
            pieces = batch.column("piece").to_numpy()
            sizes = np.array([len(p) for p in parts])
            data = np.frombuffer(b"".join(parts), np.uint8)
            begin, count = np.cumsum(sizes) - sizes, sizes - length + 1
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hashes = string_hashes(data, length, np.repeat(begin, count) + inner)
            places = np.stack([np.repeat(batch.column("key").to_numpy(), count),
                               np.repeat(batch.column("first").to_numpy(), count) + inner], axis=1)
            # Batches come sorted: only strings with the last piece can match later ones.
            cut = int(count[:np.argmax(pieces == pieces[-1])].sum())
            if cut:
                yield _joined(family.add(hashes[:cut], places[:cut]), length)
            if cut or pieces[0] != piece:
                family = IndexFamily()
            piece = pieces[-1]
            yield _joined(family.add(hashes[cut:], places[cut:]), length)
    return run


def _neighbours(*columns: np.ndarray) -> np.ndarray:
    """Whether each sorted row equals the one before it; the first does not."""
    same = np.zeros(len(columns[0]), bool)
    same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return same


_HASHED = "hash long, piece long, key long, start long, end long, found boolean"


def _hashed(length: int):
    """Hashes of strings, one of each kind for a block of texts, and the stretches
    (``found``) that are repeated within the block."""
    def run(batches):
        for batch, texts in blocks(batches):
            out = []
            for key, text, runs in zip(batch.column("key").to_pylist(), texts, batch.column("runs")):
                first, last, piece = (runs.values.field(c).to_numpy() for c in ("first", "last", "piece"))
                count = last - first + 1
                start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                hashes = string_hashes(np.frombuffer(text, np.uint8), length, start).astype(np.int64)
                out.append((hashes, np.repeat(piece, count), np.full(len(start), key), start))
            hashes, piece, key, start = (np.concatenate(c) for c in zip(*out))
            order = np.lexsort((piece, hashes))
            hashes, piece, key, start = (c[order] for c in (hashes, piece, key, start))
            same = _neighbours(hashes, piece)
            one = ~same
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (hashes[one], piece[one], key[one], start[one], start[one] + length)),
                 pa.array(np.zeros(one.sum(), bool))], ["hash", "piece", "key", "start", "end", "found"])
            again = same | np.append(same[1:], False)
            spans = _joined(np.stack([key[again], start[again]], axis=1), length)
            yield pa.RecordBatch.from_arrays(
                [spans.column("key"), spans.column("start"), *spans.columns, pa.array(np.ones(len(spans), bool))],
                ["hash", "piece", "key", "start", "end", "found"])
    return run


def _met(length: int):
    """Stretches of the strings whose hashes meet in a sorted partition."""
    def run(batches):
        last = None
        for batch in batches:
            if not len(batch):
                continue
            batch = pa.concat_batches([last, batch]) if last is not None else batch
            last = batch.slice(len(batch) - 1)
            found = batch.column("found").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(found)).select(["key", "start", "end"])
            hashes, piece, key, start = (batch.column(c).to_numpy()[~found] for c in ("hash", "piece", "key", "start"))
            same = _neighbours(hashes, piece)
            again = same | np.append(same[1:], False)[:len(same)]
            yield _joined(np.stack([key[again], start[again]], axis=1), length)
    return run


def _remaining():
    def run(batches):
        for batch, texts in blocks(batches):
            out = []
            for text, spans in zip(texts, batch.column("spans").to_pylist()):
                text, kept, end, runs = text or b"", [], 0, 0
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    if s["start"] > end or not runs:
                        kept.append(text[end:s["start"]])
                        runs += 1
                    end = max(end, s["end"])
                kept = b"".join([*kept, text[end:]])
                out.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            rows = batch.drop_columns(["text", "spans"])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                [*rows.schema.names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400, most: int = MOST) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` for each row of
    ``docs(doc_id, text)``.

    Every byte of the UTF-8 text that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same text too, is removed. Null counts as empty;
    texts shorter than ``length`` stay whole. What remains may end inside a
    character, so it is binary. Rows with equal texts get equal results. Strings with
    one piece are compared in one task if there are up to ``most``, else in many.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    runs = stored(texts.select("key", "text").mapInArrow(
        _runs(length), "key long, first long, last long, piece long, again boolean"), "string-runs")
    shared = stored(runs.groupBy("piece").agg(F.count("*").alias("n"), F.max("again").alias("again"),
                                              F.sum(F.expr("last - first + 1")).alias("strings"))
                    .where("n > 1 or again").select("piece", "strings"), "shared-pieces")

    def with_runs(pieces: DataFrame) -> DataFrame:
        by_text = (runs.join(pieces, "piece", "left_semi").distinct()
                   .groupBy("key").agg(F.collect_list(F.struct("first", "last", "piece")).alias("runs")))
        return texts.select("key", "text").join(by_text, "key")

    spans = (with_runs(shared.where(F.col("strings") <= most))
             .mapInArrow(_cut(length), "piece long, key long, first long, part binary")
             .repartition("piece").sortWithinPartitions("piece")
             .mapInArrow(_repeated(length), "key long, start long, end long"))
    common = shared.where(F.col("strings") > most)
    if not common.isEmpty():
        spans = spans.union(with_runs(common).mapInArrow(_hashed(length), _HASHED)
                            .repartition("hash").sortWithinPartitions("found", "hash", "piece")
                            .mapInArrow(_met(length), "key long, start long, end long"))
    spans = (spans.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in (
        ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()),
        ("kept_sha256", T.StringType()), ("kept_text", T.BinaryType())))])
    return (texts.join(stored(spans, "repeated-spans"), "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_remaining(), schema))
