"""Language identification: known words first, shorter and shorter character
n-grams for the others.

Every word seen in training scores by its log frequency in each language. An
unseen word takes the mean of its known five-character pieces, else of its
four-character pieces, and so on down to single characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.storage import prepare
from gaugeworks.llm.words import Words, blocks, mix, split_words

LONGEST = 5
UNDETERMINED = "und"


def _pieces(words: Words, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-character pieces of some words, with the word's place in ``which``."""
    at = np.flatnonzero((words.data & 0xC0) != 0x80)
    first = np.searchsorted(at, words.start[which])
    count = np.maximum(np.searchsorted(at, words.end[which]) - first - size + 1, 0)
    owner = np.repeat(np.arange(len(which)), count)
    begin = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    return owner, mix(words.substring_hash(at[begin], at[begin + size]) + np.uint64(size))


@dataclass
class LanguageModel:
    """``tables[n]`` has sorted hashes of known n-character pieces (0: words) and
    their log frequencies by language, less the mean over languages."""

    languages: list[str]
    prior: np.ndarray
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def _find(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, rows = self.tables[size]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        return hit, rows[at[hit]]

    def score(self, words: Words) -> np.ndarray:
        """Log score of each language for each text (one row a text)."""
        kinds, first, each = np.unique(words.hash, return_index=True, return_inverse=True)
        rows = np.zeros((len(kinds), len(self.languages)))
        if len(self.tables[0][0]) and len(kinds):
            hit, found = self._find(0, kinds)
            rows[hit] = found
            left = np.flatnonzero(~hit)
            for size in range(LONGEST, 0, -1):
                if not len(left) or not len(self.tables[size][0]):
                    continue
                owner, piece = _pieces(words, first[left], size)
                hit, found = self._find(size, piece)
                n = np.bincount(owner[hit], minlength=len(left))
                for k in range(len(self.languages)):
                    total = np.bincount(owner[hit], found[:, k], len(left))
                    rows[left, k] = total / np.maximum(n, 1)
                left = left[n == 0]
        sums = np.zeros((len(words.hash) + 1, len(self.languages)))
        np.cumsum(rows[each], axis=0, out=sums[1:])
        return sums[words.bounds[1:]] - sums[words.bounds[:-1]] + self.prior

    def predict(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text and its share of the posterior."""
        score = self.score(words)
        p = np.exp(score - score.max(axis=1, keepdims=True))
        return score.argmax(axis=1), 1 / p.sum(axis=1)


def _counts(languages: list[str]):
    def run(batches):
        for batch, texts in blocks(batches):
            lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            words = split_words(texts)
            kinds, first, each = np.unique(words.hash, return_index=True, return_inverse=True)
            of = np.repeat(lang, np.diff(words.bounds))
            by_word = np.stack([np.bincount(each[of == k], minlength=len(kinds))
                                for k in range(len(languages))], axis=1)
            for size in range(LONGEST + 1):
                if size:
                    owner, hashes = _pieces(words, first, size)
                    hashes, place = np.unique(hashes, return_inverse=True)
                    n = np.stack([np.bincount(place, by_word[owner, k], len(hashes))
                                  for k in range(len(languages))], axis=1)
                else:
                    hashes, n = kinds, by_word
                row, k = np.nonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), size, np.int32)), pa.array(hashes[row].astype(np.int64)),
                     pa.array(k.astype(np.int32)), pa.array(n[row, k].astype(np.int64))],
                    ["size", "hash", "k", "n"])
    return run


def fit_languages(docs: DataFrame, per_language: int = 4000, least: int = 2) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows with null in any of them are left out.

    About ``per_language`` documents of each language, chosen by a hash of their
    id, give the frequencies; words and pieces seen fewer than ``least`` times
    there are unknown. These two parameters bound the model, which is collected.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    empty = (np.zeros(0, np.uint64), np.zeros((0, len(languages))))
    tables = dict.fromkeys(range(LONGEST + 1), empty)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros(1), dict.fromkeys(tables, (empty[0], np.zeros((0, 1)))))
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(per_language / sizes[x])) for x in languages])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_003)) / 1_000_003 < share)
    counts = (chosen.mapInArrow(_counts(languages), "size int, hash long, k int, n long")
              .groupBy("size", "hash").agg(*[F.sum(F.when(F.col("k") == k, F.col("n")).otherwise(0)).alias(str(k))
                                             for k in range(len(languages))])
              .where("+".join(f"`{k}`" for k in range(len(languages))) + f" >= {least}").toArrow())
    size = counts["size"].to_numpy()
    hashes = counts["hash"].to_numpy().astype(np.uint64)
    n = np.stack([counts[str(k)].to_numpy() for k in range(len(languages))], axis=1).astype(float)
    for s in tables:
        own = np.flatnonzero(size == s)
        own = own[np.argsort(hashes[own])]
        if len(own):
            log = np.log((n[own] + 0.5) / (n[own].sum(axis=0) + 0.5 * len(own)))
            tables[s] = hashes[own], (log - log.mean(axis=1, keepdims=True)).astype(np.float32)
    total = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(total / total.sum()), tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) from the whole text.

    A text that is null or has no letter is ``und`` with score 0. Columns of these
    two names are replaced.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")
    columns = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch, texts in blocks(batches):
            best, share = model.predict(split_words(texts))
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
            best, share = np.where(letters, best, len(model.languages)), np.where(letters, share, 0.0)
            rows = batch.select(columns)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(names[best], pa.string()), pa.array(share)],
                [*rows.schema.names, "lang_pred", "lang_score"])
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("has_letter", letter).mapInArrow(run, schema)
