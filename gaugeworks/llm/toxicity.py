"""Toxicity of texts by a small convolutional network, trained on all labelled texts.

Words become hashed embeddings; filters over one, two and three words slide over
the whole text, and the largest answer of each filter goes into a logistic layer.
Spark tasks train the same first network on a share of the texts each, and the mean
of what they learn is the model. Each language gets its own decision threshold, which
the score then puts at 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.language_id import LanguageModel
from gaugeworks.llm.storage import prepare, stored
from gaugeworks.llm.words import Words, blocks, split_words

BUCKETS = 1 << 20
WIDTH = 6             # of an embedding
WIDTHS = (1, 2, 3)    # words under a filter
FILTERS = 4           # of each width
SHARE_BYTES = 32_000_000    # of packed words that one task learns from
_GRID = 100           # steps of a logit when thresholds are set


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    weights: np.ndarray
    offset: float = 0.0
    thresholds: dict[int, float] = field(default_factory=dict)

    def windows(self, buckets: np.ndarray) -> list[np.ndarray]:
        """Answers of the filters of each width at each word. Past the end stands nothing."""
        x = self.embedding[buckets]
        x = np.concatenate([x, np.zeros((max(WIDTHS) - 1, WIDTH), np.float32)])
        return [sum(x[k:len(buckets) + k] @ f[k] for k in range(len(f))) + b
                for f, b in zip(self.filters, self.bias)]

    def logits(self, buckets: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Log odds of texts given as :func:`_padded` returns them."""
        pooled = [np.maximum.reduceat(w, begins) for w in self.windows(buckets)]
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.offset

    def rows(self) -> np.ndarray:
        """All parameters in rows of ``WIDTH``: the embedding, then the rest."""
        rest = np.concatenate([*map(np.ravel, [*self.filters, *self.bias, self.weights]), [self.offset]])
        rest = np.append(rest, np.zeros(-len(rest) % WIDTH)).reshape(-1, WIDTH)
        return np.concatenate([self.embedding, rest.astype(np.float32)])

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> ToxicityModel:
        """The network whose :meth:`rows` these are."""
        sizes = [*(w * WIDTH * FILTERS for w in WIDTHS), *(FILTERS for _ in WIDTHS), len(WIDTHS) * FILTERS, 1]
        parts = np.split(rows[BUCKETS:].ravel(), np.cumsum(sizes))
        return cls(rows[:BUCKETS].copy(), [p.reshape(w, WIDTH, FILTERS).copy() for p, w in zip(parts, WIDTHS)],
                   [p.copy() for p in parts[len(WIDTHS):2 * len(WIDTHS)]], parts[-3].astype(float), float(parts[-2][0]))


def _padded(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with an unused one (0) after each text, which separates texts and
    stands for the only word of empty ones; and where each text begins."""
    texts = len(words.bounds) - 1
    buckets = np.zeros(len(words.hash) + max(WIDTHS) * texts, np.int64)
    owner = np.repeat(np.arange(texts), np.diff(words.bounds))
    buckets[np.arange(len(words.hash)) + max(WIDTHS) * owner] = 1 + words.hash % np.uint64(BUCKETS - 1)
    return buckets, words.bounds[:-1] + max(WIDTHS) * np.arange(texts)


def _packed(languages):
    """Texts as three bytes for each padded word, and the language of those that set
    thresholds (-1: of the others)."""
    def run(batches):
        for batch, texts in blocks(batches):
            buckets, begins = _padded(split_words(texts))
            data = buckets.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
            ends = 3 * np.append(begins, len(buckets))
            held = np.flatnonzero(batch.column("key").to_numpy() % 5 == 0)
            lang = np.full(len(texts), -1, np.int32)
            if len(held):
                lang[held] = languages.value.predict(split_words([texts[i] for i in held]))[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(lang),
                 pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                ["doc_id", "key", "lang", "words"])
    return run


def _unpacked(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Padded words and where each text begins."""
    data = np.frombuffer(b"".join(words), np.uint8).reshape(-1, 3)
    buckets = data[:, 0] | data[:, 1].astype(np.int32) << 8 | data[:, 2].astype(np.int32) << 16
    return buckets, np.cumsum([0] + [len(w) // 3 for w in words])[:-1]


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each kind (toxic or not, setting thresholds or not) each word stands."""
    for batch in batches:
        for part, words in blocks([batch], "words"):
            buckets, begins = _unpacked(words)
            kind = part.column("toxic").to_numpy() + 2 * (part.column("lang").to_numpy() >= 0)
            text = np.repeat(np.arange(len(words)), np.diff(np.append(begins, len(buckets))))
            once = np.unique(text * BUCKETS + buckets)
            found, n = np.unique(kind[once // BUCKETS] * BUCKETS + once % BUCKETS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n)], ["word", "n"])


def first_network(seen: np.ndarray, seed: int = 0) -> ToxicityModel:
    """A network before training. ``seen`` has the number of other and of toxic texts
    with each word; the first embedding dimension is the log odds that follow."""
    random = np.random.Generator(np.random.PCG64(seed))
    odds = np.log((seen + 0.5) / (seen[:, :1] + 1))       # every text has the padding
    rare = seen.sum(axis=0) < 3
    embedding = random.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
    embedding[:, 0] = np.clip(odds[1] - odds[0], -4, 4)
    embedding[rare] = 0
    embedding[0] = 0
    filters = [random.normal(0, 0.1, (w, WIDTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, 0] = 1 / len(f)
    return ToxicityModel(embedding, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                         np.full(len(WIDTHS) * FILTERS, 0.5), -2.0)


def repeats(sizes: np.ndarray) -> np.ndarray:
    """How often an epoch shows each text of a class, given the classes' sizes: a rare
    class is repeated until it is half as large as the other."""
    return np.maximum(1, sizes[::-1] // (2 * np.maximum(1, sizes))).astype(int)


def train(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, times: np.ndarray, epochs: int = 4,
          rate: float = 0.05, batch: int = 32, seed: int = 0) -> None:
    """Fit a network to labelled texts, given as padded words, each shown as many
    ``times`` in an epoch as its class asks."""
    random = np.random.Generator(np.random.PCG64(seed))
    shown = np.repeat(np.arange(len(texts)), times[toxic.astype(int)])
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for part in np.array_split(random.permutation(shown), max(1, len(shown) // batch)):
            if len(part):
                _descend(model, [texts[i] for i in part], toxic[part], step)


def _learned(start, times: np.ndarray):
    """Parameters that change when the networks of ``start`` learn from a share of the
    texts: the first from all of them, the second without those that set thresholds."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("toxic", "ascending")])
        buckets, begins = _unpacked(table["words"].to_pylist())
        texts = np.split(buckets, begins[1:])
        toxic, held = table["toxic"].to_numpy().astype(float), table["lang"].to_numpy() >= 0
        out = []
        for k, first in enumerate(start.value):
            model, own = ToxicityModel.of_rows(first), np.flatnonzero(~held | (k == 0))
            train(model, [texts[i] for i in own], toxic[own], times)
            rows = model.rows()
            changed = np.flatnonzero((rows != first).any(axis=1))
            out.append(pa.table([pa.array(np.full(len(changed), k, np.int32)), pa.array(changed.astype(np.int32)),
                                 *map(pa.array, rows[changed].T)],
                                ["network", "row", *(f"x{i}" for i in range(WIDTH))]))
        return pa.concat_tables(out)
    return run


def _held_logits(shared):
    """Logits, on a grid, of texts that set thresholds."""
    def run(batches):
        for batch in batches:
            for part, words in blocks([batch], "words"):
                logits = np.round(np.clip(shared.value.logits(*_unpacked(words)), -30, 30) * _GRID)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array(logits.astype(np.int32)), part.column("toxic")],
                    ["lang", "logit", "toxic"])
    return run


def _descend(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, step: float) -> None:
    """One gradient step. Only the words under each filter's largest answer take part."""
    bounds = np.cumsum([0] + [len(t) for t in texts])
    buckets = np.concatenate(texts)
    answers = np.concatenate(model.windows(buckets), axis=1)
    at = np.stack([b + answers[b:e].argmax(axis=0) for b, e in zip(bounds[:-1], bounds[1:])])
    pooled = np.maximum(answers[at, np.arange(answers.shape[1])], 0)
    error = (toxic - 1 / (1 + np.exp(-(pooled @ model.weights + model.offset)))) / len(texts)
    back = error[:, None] * model.weights * (pooled > 0)
    model.weights += step * 10 * (error @ pooled)
    model.offset += step * 10 * error.sum()
    buckets = np.concatenate([buckets, np.zeros(max(WIDTHS), np.int64)])
    for i, (f, b) in enumerate(zip(model.filters, model.bias)):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        b += step * back[:, own].sum(axis=0)
        for k in range(len(f)):
            under = buckets[at[:, own] + k]
            x = model.embedding[under]
            change = back[:, own, None] * f[k].T[None]
            f[k] += step * np.einsum("tf,tfd->df", back[:, own], x)
            np.add.at(model.embedding, under, (step * change).astype(np.float32))
    model.embedding[0] = 0


def calibrate(logits: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray, prior: float = 0.0) -> float:
    """The logit that best separates the classes by F1, pulled towards ``prior``
    where there are few toxic texts. Each row counts as the number of texts it
    ``stands_for``; ``toxic`` is the share of toxic ones among them."""
    order = np.argsort(-logits)
    hits = np.cumsum((toxic * stands_for)[order])
    f1 = 2 * hits / np.maximum(np.cumsum(stands_for[order]) + (toxic * stands_for).sum(), 1e-300)
    if not toxic.any():
        return prior
    i = int(np.argmax(f1))
    below = logits[order[i + 1]] if i + 1 < len(order) else logits[order[i]] - 1
    weight = hits[-1] / (hits[-1] + 20)
    return float(weight * (logits[order[i]] + below) / 2 + (1 - weight) * prior)


def fit_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel,
                 share_bytes: int = SHARE_BYTES) -> ToxicityModel:
    """Learn from all ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    Words are counted over all these texts. Tasks then train on about ``share_bytes``
    of packed words each. A fifth of the texts sets the thresholds, by a network that
    has not learned from them. Null labels are left out; without both classes every
    text scores below 0.5.
    """
    spark = docs.sparkSession
    prepare(spark)
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    packed = T.StructType([docs.schema["doc_id"], T.StructField("key", T.LongType()),
                           T.StructField("lang", T.IntegerType()), T.StructField("words", T.BinaryType())])
    texts = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
                   .mapInArrow(_packed(spark.sparkContext.broadcast(languages)), packed)
                   .join(labels.hint("merge"), "doc_id").select("key", "lang", "toxic", "words"), "labelled-words")
    counts = texts.mapInArrow(_presence, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(4 * BUCKETS)
    seen[counts["word"].to_numpy()] = counts["n"].to_numpy()
    seen = seen.reshape(2, 2, BUCKETS)
    first = [first_network(seen.sum(axis=0)).rows(), first_network(seen[0]).rows()]
    sizes = seen[:, :, 0].sum(axis=0)
    if not sizes.all():
        model = ToxicityModel.of_rows(first[0])
        model.weights[:], model.offset, model.thresholds = 0, -5.0, {-1: 0.0}
        return model
    times = repeats(sizes)
    shares = 1 + texts.agg(F.sum(F.octet_length("words"))).first()[0] // share_bytes
    values = [f"x{i}" for i in range(WIDTH)]
    learned = (texts.groupBy(F.pmod("key", F.lit(shares)).alias("share"))
               .applyInArrow(_learned(spark.sparkContext.broadcast(first), times),
                             "network int, row int, " + ", ".join(f"{x} float" for x in values))
               .groupBy("network", "row").agg(*[F.avg(x).cast("float").alias(x) for x in values]).toArrow())
    network, row = learned["network"].to_numpy(), learned["row"].to_numpy()
    for k, rows in enumerate(first):
        rows[row[network == k]] = np.stack([learned[x].to_numpy()[network == k] for x in values], axis=1)
    model, part = map(ToxicityModel.of_rows, first)
    held = (texts.where("lang >= 0")
            .mapInArrow(_held_logits(spark.sparkContext.broadcast(part)), "lang int, logit int, toxic int")
            .groupBy("lang", "logit").agg(F.count("*").alias("n"), F.avg("toxic").alias("toxic")).toArrow().to_pandas())
    logits = held["logit"].to_numpy() / _GRID
    toxic, n, lang = (held[c].to_numpy() for c in ("toxic", "n", "lang"))
    model.thresholds[-1] = calibrate(logits, toxic, n, float(np.log(times[1] / times[0])))
    for k in np.unique(lang):
        own = lang == k
        model.thresholds[int(k)] = calibrate(logits[own], toxic[own], n[own], model.thresholds[-1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, languages: LanguageModel) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, from the whole text; 0.5 is the threshold
    of the text's language. Null counts as empty. A column of this name is replaced."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model, languages))
    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def run(batches):
        model, languages = shared.value
        limit = np.array([model.thresholds.get(k, model.thresholds[-1]) for k in range(len(languages.languages))])
        for batch, texts in blocks(batches):
            words = split_words(texts)
            logit = model.logits(*_padded(words)) - limit[languages.predict(words)[0]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))],
                [*batch.schema.names, "toxicity"])
    return docs.mapInArrow(run, schema)
