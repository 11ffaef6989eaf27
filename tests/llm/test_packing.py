"""Packing against the tokenizer library and exhaustive search."""

import os
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest

from gaugeworks.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_ids(text, end):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids + [end]


def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark):
    texts = [None, "", "  ", "One two three.", "é" * 40, "x" * 9000, " ".join(str(n) for n in range(700)),
             "<|endoftext|> 😀", *["A short line."] * 9, *[" ".join(["word"] * n) for n in range(1, 60, 3)]]
    rows = [(i if i % 11 else None, text, "extra", i) for i, text in enumerate(texts)] + [(3, texts[3], "extra", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, rank int").repartition(5)
    got = packing.pack_documents(docs, VOCABULARY, size=64, end=7).collect()

    pieces = defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64
        pieces[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in pieces.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64

    cut = Counter()
    for doc_id, text, *_ in rows:
        ids = expected_ids(text, 7)
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        cut.update((doc_id, k, a, tuple(ids[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:])))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["tokens"], "<u4").tolist()))
                   for r in got) == cut
    total = sum(r["length"] for r in got)
    assert len(pieces) <= -(-total // 64) + 1


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_fullest_choice_equals_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(200):
        left = Counter(rng.integers(1, 20, rng.integers(0, 8)).tolist())
        room = int(rng.integers(0, 40))
        sums = {0}
        for length in left.elements():
            sums |= {s + length for s in sums}
        chosen = packing.fullest(left, room)
        assert all(n <= left[x] for x, n in chosen.items())
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)


def fewest(lengths, size):
    """Sequences that the best packing of ``lengths`` needs."""
    @lru_cache(None)
    def need(free, rest):
        if not rest:
            return 0
        opened = [1 + need(tuple(sorted((*free, size - rest[0]))), rest[1:])]
        return min(opened + [need(tuple(sorted((*free[:i], f - rest[0], *free[i + 1:]))), rest[1:])
                             for i, f in enumerate(free) if f >= rest[0]])
    return need((), tuple(sorted(lengths, reverse=True)))


def test_plans_use_every_piece_and_few_sequences():
    rng = np.random.default_rng(5)
    extra = 0
    for _ in range(60):
        lengths = rng.integers(1, 31, rng.integers(1, 10)).tolist()
        plan = packing.plan_sequences(Counter(lengths), 30)
        used = Counter()
        for times, chosen in plan:
            assert sum(x * n for x, n in chosen.items()) <= 30
            used.update({x: times * n for x, n in chosen.items()})
        assert used == Counter(lengths)
        extra += sum(times for times, _ in plan) - fewest(lengths, 30)
    assert extra <= 2


@pytest.mark.parametrize("count", [1000, 100_000])
def test_many_pieces_leave_little_room(count):
    lengths = Counter(np.random.default_rng(1).geometric(1 / 250, count).clip(1, 1024).tolist())
    sequences = sum(times for times, _ in packing.plan_sequences(lengths, 1024))
    assert sequences <= -(-sum(x * n for x, n in lengths.items()) // 1024) + 1
