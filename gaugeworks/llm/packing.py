"""Packing tokenised documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length decides how sequences are filled, and
there are never more different lengths than a sequence has tokens. So the plan is
made once from that small table, whatever the size of the corpus; each piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm import bpe
from gaugeworks.llm.storage import prepare, stored
from gaugeworks.llm.words import blocks

_LONG_RUN = re.compile(rf"\S{{{bpe.LEAF}}}|\s{{{bpe.LEAF}}}")
_RANKS = 40         # bits for a rank beside its length


def fullest(left: dict[int, int], room: int) -> Counter:
    """The lengths, each used at most ``left`` times, that fill ``room`` best.

    Bit ``s`` of ``sums`` says whether some choice adds up to ``s``. Longer pieces
    come first, so that short ones stay for later gaps."""
    steps, sums, cut = [], 1, (2 << room) - 1
    for length in sorted((x for x in left if x <= room), reverse=True):
        for _ in range(min(left[length], room // length)):
            wider = (sums | sums << length) & cut
            if wider == sums:
                break
            steps.append((length, sums))
            sums = wider
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences of ``size`` with ``counts`` pieces of each length, as
    ``(repetitions, {length: pieces in each})``.

    Every sequence takes the longest piece left and the lengths that leave the
    least slack beside it. The same choice holds until one of its lengths runs
    short, so it is made once and repeated."""
    left, plan = {x: n for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, size - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[x] // n for x, n in chosen.items())
        for x, n in chosen.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
        plan.append((times, dict(chosen)))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows of ``length and first rank, first sequence, pieces in each, first offset``
    in ascending order."""
    rank, rows, sequence = Counter(), [], 0
    for times, chosen in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length << _RANKS | rank[length], sequence, n, offset))
            rank[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _cut(n: int, size: int) -> list[int]:
    """Bounds of the pieces of ``n`` tokens: all full but perhaps the first."""
    return [0, *range((n - 1) % size + 1, n + 1, size)]


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end: int) -> DataFrame:
    """The tokens of each ``text`` and the token ``end``, cut where they exceed ``size``.

    ``dealt`` and ``nth`` number the pieces of one length within a partition."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bpe.read_vocabulary(vocabulary))
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
              ("dealt", pa.int32()), ("nth", pa.int64())]

    def run(batches):
        import tiktoken
        ranks, special = shared.value
        fast = tiktoken.Encoding("byte-level", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens=special)
        careful, seen, task = bpe.Codec(ranks, special), [0] * (size + 1), TaskContext.get().partitionId()
        for batch, texts in blocks(batches):
            rows, source = [], []
            for i, text in enumerate(texts):
                text = (text or b"").decode()
                ids = (careful.encode(text) if _LONG_RUN.search(text)
                       else fast.encode_to_numpy(text, allowed_special="all"))
                ids = np.append(ids, end).astype("<u4")
                bounds = _cut(len(ids), size)
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((k, a, b - a, ids[a:b].tobytes(), task, seen[b - a]))
                    seen[b - a] += 1
                    source.append(i)
            columns = zip(*rows) if rows else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int32())),
                 *(pa.array(c, t) for c, (_, t) in zip(columns, fields))],
                ["doc_id", *(name for name, _ in fields)])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
             "tokens binary, dealt int, nth long")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end: int = 2) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``size`` tokens.

    ``doc_id, piece, start, length, tokens, sequence_id, offset``: ``tokens`` holds
    the ids as unsigned little-endian 32-bit numbers, the last piece ending in
    ``end``; ``start`` counts the document's tokens before the piece. A document
    longer than ``size`` is cut into full pieces, of which the first may be shorter.
    Null texts count as empty and still take one token. Rows that repeat an id, or
    have none, are packed like any other. Only ``doc_id`` and ``text`` are read.
    """
    pieces = stored(token_pieces(docs, vocabulary, size, end), "pieces")
    dealt = pieces.groupBy("length", "dealt").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    dealt = stored(dealt.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in dealt.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, size)))

    def place(batches):
        key, sequence, each, offset = places.value.T
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            wanted = length << _RANKS | rank
            row = np.searchsorted(key, wanted, "right") - 1
            nth = wanted - key[row]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[row] + nth // each[row]),
                 pa.array(offset[row] + nth % each[row] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    ranked = (pieces.join(dealt.drop("n"), ["length", "dealt"])
              .select("doc_id", "piece", "start", "length", "tokens", (F.col("before") + F.col("nth")).alias("rank")))
    return ranked.mapInArrow(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
                             + ", sequence_id long, offset long")
