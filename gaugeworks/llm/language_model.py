"""A word trigram model of a corpus, kept as a trie in compact memory-mapped levels.

One level holds all contexts of the training texts (single words and pairs of words),
the next one each context's successors, as numbers relative to it. Both are Elias-Fano
sequences; the smoothed probabilities are quantised to a byte. The trie is cut into
parts by the context's hash, which Spark tasks build side by side in the shared folder,
so the many continuations of a frequent word are dealt out by the word that follows it.
"""

from __future__ import annotations

import json
import os
import tempfile
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm import elias_fano
from gaugeworks.llm.storage import prepare, work_path
from gaugeworks.llm.words import Words, blocks, mix, split_words

BEGIN, END = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179)
DISCOUNT = 0.75
PART_BYTES = 64_000_000     # of training text for each part of the trie's single words
PAIR_PARTS = 4              # parts of word pairs for each part of single words
WORD_BITS, PAIR_BITS = 63, 40       # of a context's hash within its part: unseen pairs pass for seen ones once in a million
_FLUSH = 2_000_000          # tokens that a task counts at a time
_STEPS = 8                  # levels for each halving of a probability
_LEVELS = ("contexts", "successors")
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words, each text between ``BEGIN`` and ``END``, and where texts begin."""
    texts = len(words.bounds) - 1
    starts = words.bounds[:-1] + 2 * np.arange(texts)
    out = np.empty(len(words.hash) + 2 * texts, np.uint64)
    out[starts], out[words.bounds[1:] + 2 * np.arange(texts) + 1] = BEGIN, END
    owner = np.repeat(np.arange(texts), np.diff(words.bounds))
    out[np.arange(len(words.hash)) + 2 * owner + 1] = words.hash
    return out, starts


def _quantise(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log2(np.maximum(p, 1e-30)) * _STEPS), 0, 255).astype(np.uint8)


_PROBABILITY = np.append(2.0 ** (-np.arange(256) / _STEPS), 0.0)      # the last: not in the trie


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one after it."""
    return mix(tokens[:-1] * _PAIR + tokens[1:])


def _edges(kinds: np.ndarray, parts: int) -> list[int]:
    """Where the contexts of each part begin in sorted hashes, and their end."""
    return [0, *np.searchsorted(kinds, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)), len(kinds)]


def _short(context: np.ndarray, parts: int, first_part: int) -> np.ndarray:
    """The leading bits of hashes after those that choose the part."""
    return (context * np.uint64(parts)) >> np.uint64(64 - (PAIR_BITS if first_part else WORD_BITS))


def _pack(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones and so on, compressed, after their size."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_rising(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _count(context: np.ndarray, following: np.ndarray, inner: np.ndarray, parts: int, first_part: int):
    """Counts of contexts and, where ``inner``, of their successors: a row for each
    part that has any."""
    kinds, each, n = np.unique(context, return_inverse=True, return_counts=True)
    pair, pair_n = np.unique((each[inner].astype(np.uint64) << np.uint64(32))
                             | (following[inner] & np.uint64(0xFFFFFFFF)), return_counts=True)
    first = np.searchsorted(pair >> np.uint64(32), np.arange(len(kinds) + 1))
    edges = _edges(kinds, parts)
    rows = [(first_part + k, _pack_rising(_short(kinds[a:b], parts, first_part)), n[a:b], np.diff(first[a:b + 1]), pair[first[a]:first[b]].astype(np.uint32),
             pair_n[first[a]:first[b]]) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
         *(pa.array([_pack(r[i].astype(np.uint32)) for r in rows], pa.binary()) for i in range(2, 6))],
        ["part", "context", "n", "degree", "next", "next_n"])


def _both_counts(tokens: np.ndarray, parts: int):
    inner = tokens != END
    yield _count(tokens, np.append(tokens[1:], END), inner, parts, 0)
    whole = np.flatnonzero(inner[:-1] & inner[1:])
    yield _count(_pairs(tokens)[whole], tokens[whole + 2], np.ones(len(whole), bool), PAIR_PARTS * parts, parts)


def _counts(parts: int):
    def run(batches):
        held, size = [], 0
        for _, texts in blocks(batches):
            held.append(_tokens(split_words(texts))[0])
            size += len(held[-1])
            if size >= _FLUSH:
                yield from _both_counts(np.concatenate(held), parts)
                held, size = [], 0
        if held:
            yield from _both_counts(np.concatenate(held), parts)
    return run


def _write(folder: str, arrays: dict[str, np.ndarray]) -> None:
    """All arrays of a part at once: a retried task finds them or writes the same."""
    remote = "://" in folder
    if not remote and os.path.exists(folder):
        return
    if not remote:
        os.makedirs(os.path.dirname(folder), exist_ok=True)
    local = tempfile.mkdtemp(dir=None if remote else os.path.dirname(folder))
    layout, at = {}, 0
    with open(os.path.join(local, "values"), "wb") as out:
        for name, values in arrays.items():
            layout[name] = (at, values.dtype.str, len(values))
            at += out.write(values.tobytes() + bytes(-values.nbytes % 8))
    with open(os.path.join(local, "layout"), "w") as out:
        json.dump(layout, out)
    if remote:
        from pyarrow import fs
        fs.copy_files(local, folder)
    else:
        try:
            os.rename(local, folder)
        except OSError:
            if not os.path.exists(folder):
                raise


def _build(folder: str, parts: int):
    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        column = lambda name: np.concatenate([_unpack(x, np.uint32) for x in table[name].to_pylist()])
        context, each = np.unique(np.concatenate([_unpack_rising(x) for x in table["context"].to_pylist()]),
                                  return_inverse=True)
        n = np.bincount(each, column("n")).astype(np.int64)
        key = (np.repeat(each, column("degree")).astype(np.uint64) << np.uint64(32)) | column("next")
        key, place = np.unique(key, return_inverse=True)
        times = np.bincount(place, column("next_n")) if len(key) else np.zeros(0)
        owner = (key >> np.uint64(32)).astype(np.int64)
        share = (times - DISCOUNT) / n[owner]
        rest = 1 - np.bincount(owner, share, len(context))
        arrays = {"rest": _quantise(rest), "share": _quantise(share)}
        single = part < parts
        if single:
            arrays["count"] = n
        for level, values, universe in zip(
                _LEVELS, (context, key), (1 << (WORD_BITS if single else PAIR_BITS), len(context) << 32)):
            arrays |= {f"{level}-{k}": v for k, v in elias_fano.encode(values, universe).items()}
        _write(f"{folder}/{part}", arrays)
        own = (context != _short(np.array([BEGIN]), parts, 0)) & single
        return pa.table({"part": pa.array([part], pa.int32()), "words": [int(own.sum())], "tokens": [int(n[own].sum())]})
    return run


@dataclass
class TrigramModel:
    """Where a trie lies, and its number of parts of single words, different words and tokens."""

    folder: str
    parts: int
    words: int
    tokens: int


class _Part:
    def __init__(self, folder: str):
        values = np.memmap(os.path.join(folder, "values"), np.uint8, "r").view(np.ndarray)
        with open(os.path.join(folder, "layout")) as f:
            arrays = {name: np.frombuffer(values, kind, n, at) for name, (at, kind, n) in json.load(f).items()}
        self.count, self.rest, self.share = arrays.get("count"), arrays["rest"], arrays["share"]
        self.contexts, self.successors = (elias_fano.Sequence(
            {k: arrays[f"{level}-{k}"] for k in ("size", "high", "zeros", "low")}) for level in _LEVELS)


def fit_trigrams(docs: DataFrame) -> TrigramModel:
    """Count all words, pairs and triples of ``docs(text)`` and build the trie. Null
    texts count as empty.
    """
    spark = docs.sparkSession
    prepare(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(3, (size // PART_BYTES).bit_length())
    folder = work_path(spark, "trigrams")
    kinds = "part int, context binary, n binary, degree binary, next binary, next_n binary"
    built = (docs.select("text").mapInArrow(_counts(parts), kinds).groupBy("part")
             .applyInArrow(_build(folder, parts), "part int, words long, tokens long")).collect()
    return TrigramModel(folder, parts, sum(r["words"] for r in built), sum(r["tokens"] for r in built))


class _Trie:
    """The parts of a model, mapped when they are first needed."""

    def __init__(self, model: TrigramModel):
        self.model, self._open = model, {}

    def _part(self, k: int) -> _Part | None:
        if k not in self._open:
            folder = f"{self.model.folder}/{k}"
            if "://" in folder:
                from pyarrow import fs
                local = tempfile.mkdtemp()
                fs.copy_files(folder, local)
                folder = local
            self._open[k] = _Part(folder) if os.path.exists(folder) else None
        return self._open[k]

    def _follow(self, contexts: np.ndarray, following: np.ndarray, parts: int, first_part: int):
        """For each context and the token after it: the context's count (of single words
        only), the share that it leaves to shorter contexts, and the token's own share."""
        kinds, each = np.unique(contexts, return_inverse=True)
        count, rest = np.zeros(len(kinds), np.int64), np.ones(len(kinds))
        pair, place = np.unique((each.astype(np.uint64) << np.uint64(32)) | (following & np.uint64(0xFFFFFFFF)),
                                return_inverse=True)
        context, share = (pair >> np.uint64(32)).astype(np.int64), np.zeros(len(pair))
        edges = _edges(kinds, parts)
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            part = self._part(first_part + k) if b > a else None
            if part is None:
                continue
            at = part.contexts.find(_short(kinds[a:b], parts, first_part))
            known = at >= 0
            rest[a:b][known] = _PROBABILITY[part.rest[at[known]]]
            if part.count is not None:
                count[a:b][known] = part.count[at[known]]
            first, last = np.searchsorted(context, [a, b])
            own = np.flatnonzero(known[context[first:last] - a]) + first
            key = (at[context[own] - a].astype(np.uint64) << np.uint64(32)) | (pair[own] & np.uint64(0xFFFFFFFF))
            found = part.successors.find(key)
            share[own[found >= 0]] = _PROBABILITY[part.share[found[found >= 0]]]
        return count[each], rest[each], share[place]

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count in training of each token, its probability alone and after the two before."""
        parts = self.model.parts
        count, rest, share = self._follow(tokens, np.append(tokens[1:], END), parts, 0)
        alone = (count + 1) / (self.model.tokens + self.model.words + 1)
        p = np.append(0.0, share[:-1] + rest[:-1] * alone[1:])
        _, rest, share = self._follow(_pairs(tokens)[:-1], tokens[2:], PAIR_PARTS * parts, parts)
        p[2:] = share + rest * p[2:]
        return count, alone, p


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """``docs`` with ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``word_score`` and ``score``: log10 probabilities of the whole text by single words
    and by the model. Columns of these names are replaced."""
    prepare(docs.sparkSession)
    new = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("word_score", T.DoubleType()), ("score", T.DoubleType())]
    docs = docs.drop(*(n for n, _ in new))
    schema = T.StructType([*docs.schema.fields, *(T.StructField(*x) for x in new)])

    def run(batches):
        trie = _Trie(model)
        for batch, texts in blocks(batches):
            tokens, starts = _tokens(split_words(texts))
            count, alone, p = trie.score(tokens)
            own = tokens != BEGIN
            p = np.where(own, np.maximum(p, 1e-300), 1)
            sums = [np.add.reduceat(x, starts) for x in (
                own.astype(np.int64), (own & (count > 0)).astype(np.int64), np.where(own, np.log10(alone), 0), np.log10(p))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)],
                                             [*batch.schema.names, *(n for n, _ in new)])
    return docs.mapInArrow(run, schema)
