"""Text operators against brute force on small made-up documents."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import (bpe, elias_fano, language_id, language_model, near_duplicates, personal_data,
                            repeated_passages, toxicity)
from gaugeworks.llm.words import split_words

LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(6000))
SCHEMA = "doc_id long, text string, component_id long, ids string"     # the last two clash with results


def frame(spark, texts):
    rows = [(i, t, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here at all", -1, "x"), rows[0]], SCHEMA)


def near_copies():
    """Groups with edits, chains, exact copies and short texts, invented for the test."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
    texts = [None, "", "one", "One", "two words", " \t\n", LONG, LONG + " tail", "é ñ ß 字 text"]
    for _ in range(25):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(1, 5)):
            words[at] = f"e{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    for i in range(12):       # each like the next, the ends unlike
        texts.append(" ".join(f"c{k}" for k in range(i * 6, i * 6 + 120)))
    return texts + texts[-3:]


def test_near_duplicates_equal_brute_force(spark):
    texts = near_copies()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    rows = near_duplicates.near_duplicates(frame(spark, texts), 4).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None and not r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (
                len(sets[r["doc_id"]]), root(r["doc_id"]), root(r["doc_id"]) == r["doc_id"])


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2 ** 64, (2, 3000), np.uint64)
    b[:2500] = a[:2500]
    x, y = near_duplicates.sketch(a), near_duplicates.sketch(b)
    assert (np.maximum(x, y) == near_duplicates.sketch(np.union1d(a, b))).all()
    n = np.array([3000.0])
    assert abs(near_duplicates.likely_jaccard(x[None], y[None], n, n)[0] - 2500 / 3500) < 0.15


@pytest.mark.parametrize("most", [repeated_passages.MOST, 60, 0])
def test_repeated_passages_equal_brute_force(spark, most):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared, long_shared = word(90), word(300)
    texts = [None, "", word(99), "a" * 350, word(200) + shared + word(40), shared + word(150),
             word(30) + long_shared + word(50) + long_shared[20:], long_shared, word(500), "ab" * 200]
    texts += [texts[8]]
    size, docs = 100, [(t or "").encode() for t in texts] + [b"no id here at all"]
    seen = collections.Counter(t[i:i + size] for t in [*docs, docs[0]] for i in range(len(t) - size + 1))
    rows = repeated_passages.remove_repeated_passages(frame(spark, texts), size, most).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = docs[r["doc_id"] if r["doc_id"] is not None else -1]
        gone = [any(seen[text[i:i + size]] > 1 for i in range(max(0, at - size + 1), min(at, len(text) - size) + 1))
                for at in range(len(text))]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), len(text) - len(kept), runs)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest() and bytes(r["kept_text"]) == kept


def test_index_family_reports_every_repetition():
    rng = np.random.default_rng(2)
    family, seen, found = repeated_passages.IndexFamily(), collections.defaultdict(set), set()
    for batch in range(40):
        hashes = rng.integers(0, 3000, 50).astype(np.uint64)
        places = np.stack([np.full(50, batch), np.arange(50)], axis=1)
        for h, p in zip(hashes, places):
            seen[h].add(tuple(p))
        found |= set(map(tuple, family.add(hashes, places)))
    assert found == {p for places in seen.values() if len(places) > 1 for p in places}
    assert len(family.levels) < 12


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(*bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def odd_texts():
    rng = random.Random(4)
    alphabet = ["a", "the", " ", "  ", "\n", "'s", "'", "''re", "é", "字", " ", "9", "!?", "<|endoftext|>", "\x00", "𝄞"]
    return ["".join(rng.choice(alphabet) for _ in range(n)) for n in (0, 1, 5, 40, 300, 900) for _ in range(30)]


def test_tokens_equal_the_library(codec):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*odd_texts(), LONG]:
        ids = known.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == known.decode(ids, skip_special_tokens=False)


def test_joined_leaves_equal_whole_text(codec):
    rng = random.Random(6)
    unsplit = ["".join(rng.choice("abcdeéthin字") for _ in range(3000)), "a" * 2000, "<|endoftext|>" * 90]
    for text in [*odd_texts(), *unsplit]:
        whole = codec._bpe.encode(text, allowed_special="all")
        for leaf in (7, 64):
            if text:
                assert codec._encode_piece(text, leaf) == whole


def test_round_trip_keeps_rows_and_columns(spark):
    docs = frame(spark, [None, "", "a b", LONG])
    out = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert len(out) == 6 and all(r["decoded"] == (r["text"] or "") and r["component_id"] == -1 for r in out)


def test_elias_fano_finds_exactly_what_it_holds():
    rng = np.random.default_rng(3)
    for n, universe in ((0, 1000), (1, 2 ** 63), (5, 6), (3000, 2 ** 62), (3000, 5000)):
        values = np.unique(rng.integers(0, universe, n).astype(np.uint64))
        sequence = elias_fano.Sequence(elias_fano.encode(values, universe))
        asked = np.unique(np.concatenate([values, rng.integers(0, universe, 500).astype(np.uint64)]))
        at = np.searchsorted(values, asked)
        there = np.isin(asked, values)
        assert (sequence.find(asked) == np.where(there, at, -1)).all()


def test_language_model_scores(spark):
    texts = [None, "", "A b", "a b c a b", LONG, *["the cat sat on the mat"] * 20]
    docs = frame(spark, texts)
    model = language_model.fit_trigrams(docs)
    words = lambda t: [*(t or "").encode().lower().split(), None]
    counts = collections.Counter(w for t in [*texts, "no id here at all", texts[0]] for w in words(t))
    assert (model.tokens, model.words) == (sum(counts.values()), len(counts))
    new = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "mat the on sat cat the"), (3, "unseen"), (4, None)],
                                "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score_texts(new, model).collect()}
    for r in got.values():
        alone = sum(np.log10((counts[w] + 1) / (model.tokens + model.words + 1)) for w in words(r["text"]))
        assert r["n_tokens"] == len(words(r["text"])) and abs(r["word_score"] - alone) < 1e-9
        assert r["n_known"] == sum(w in counts for w in words(r["text"])) and r["score"] < 0
    assert got[1]["score"] > got[2]["score"] and got[1]["score"] > got[1]["word_score"]


def test_trigram_scores_equal_a_plain_model(spark):
    rng = random.Random(3)
    draw = lambda: " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randrange(12)))
    texts, new = [draw() for _ in range(150)], [draw() for _ in range(40)] + ["z a z", "", None, "h h h h"]
    words = lambda t: ["<", *(t or "").split(), ">"]
    after = collections.defaultdict(collections.Counter)
    for w in map(words, texts):
        for i in range(1, len(w)):
            for context in {(), (w[i - 1],), tuple(w[max(0, i - 2):i])}:
                after[context][w[i]] += 1
    total, kinds = sum(after[()].values()), len(after[()])

    def probability(context, word):
        if not context:
            return (after[()][word] + 1) / (total + kinds + 1)
        seen, lower = after.get(context), probability(context[1:], word)
        if not seen:
            return lower
        n = sum(seen.values())
        return max(seen[word] - language_model.DISCOUNT, 0) / n + language_model.DISCOUNT * len(seen) / n * lower

    model = language_model.fit_trigrams(frame(spark, texts))
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    for r in language_model.score_texts(docs, model).collect():
        w = words(new[r["doc_id"]])
        plain = sum(np.log10(probability(tuple(w[max(0, i - 2):i]), w[i])) for i in range(1, len(w)))
        assert abs(r["score"] - plain) < 0.04 * (len(w) - 1)      # probabilities are kept in steps of 9%


def test_languages_and_their_limits(spark):
    # Invented sentences in two languages.
    rows = [(i, " ".join(random.Random(i).choices(w, k=12)), lang) for i in range(80)
            for lang, w in (("en", ["the", "house", "with", "green", "water"]), ("de", ["das", "haus", "mit", "grünem", "wasser"]))]
    model = language_id.fit_languages(spark.createDataFrame([*rows, (None, "x", None)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "The houses"), (2, "häuser wassers"), (3, None), (4, "12 !"), (5, ""), (6, LONG)],
                                 "doc_id long, text string").withColumn("lang_pred", F.lit(0))
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["lang_score"] <= 1 for r in got.values()) and len(got) == 6
    none = language_id.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(400)}" for _ in range(30)]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["zurgl", "blarf"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (9999, None, None)], "doc_id long, text string, toxic int")
    train = docs.where("doc_id < 400 or doc_id = 9999")
    languages = language_id.fit_languages(train.withColumn("lang", F.lit("xx")))
    model = toxicity.fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"), languages)
    got = toxicity.score_toxicity(docs, model, languages).collect()
    assert len(got) == 601 and all(0 <= r["toxicity"] <= 1 for r in got)
    right = [(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in got if 400 <= r["doc_id"] < 600]
    assert np.mean(right) > 0.95


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up insults, each in a few texts of many, stand for rare toxic words.
    rng = random.Random(9)
    rows = [(i, " ".join([*(f"w{rng.randrange(50)}" for _ in range(6)), *([f"zurgl{i // 20 % 700}"] * (i % 2))]), i % 2)
            for i in range(14_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    languages = language_id.fit_languages(docs.limit(0).withColumn("lang", F.lit("xx")))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), languages, 100_000)
    insults = split_words([" ".join(f"zurgl{k}" for k in range(700)).encode()]).hash
    odds = model.embedding[1 + (insults % np.uint64(toxicity.BUCKETS - 1)).astype(int), 0]
    assert (odds > 2.5).all()
    got = toxicity.score_toxicity(docs, model, languages).where("(toxicity >= 0.5) = (toxic = 1)")
    assert got.count() > 13_800


def test_threshold_of_a_balanced_sample_fits_the_whole_table():
    rng = np.random.default_rng(7)
    toxic = (np.arange(40_000) % 40 == 0).astype(float)
    logits = rng.normal(size=len(toxic)) + 2 * toxic
    whole = toxicity.calibrate(logits, toxic, np.ones(len(toxic)))
    some = (toxic == 1) | (np.arange(len(toxic)) % 40 == 1)
    sampled = toxicity.calibrate(logits[some], toxic[some], np.where(toxic[some] == 1, 1.0, 39.0))
    assert abs(sampled - whole) < 0.4 and sampled > 1.5


def test_personal_data_places_and_masks(spark):
    # All addresses and numbers are invented; 4111111111111111 is a public test number.
    text = "é mail ab.c@d-e.org, ip 10.0.0.1 or 300.1.1.1, card 4111 1111-1111 1111 not 4111111111111112, +1 (499) 555-6503."
    docs = frame(spark, [None, "", text, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 50_000, "x" * 50_000 + "@"])
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    cut = lambda r, t: [(personal_data.KINDS[s["kind"]], t[s["start"]:s["end"]]) for s in r["base"]]
    assert cut(rows[2], text) == [("email", "ab.c@d-e.org"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"),
                                  ("phone", "+1 (499) 555-6503")]
    assert cut(rows[3], "a@b.c_d@e.f") == [("email", "a@b.c"), ("email", "_d@e.f")]
    assert cut(rows[4], "1.2.3.4.5.6.7.8") == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert all(rows[i]["base"] == [] for i in (0, 1, 5, 6)) and len(rows) == 8
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2]["text"].startswith("é mail <email>, ip <ip> or 300.1.1.1, card <card> not 4111111111111112, <phone>")
    assert masked[0]["text"] is None and masked[5]["text"] == "9" * 50_000


@pytest.mark.parametrize("run", [
    lambda d: near_duplicates.near_duplicates(d), lambda d: repeated_passages.remove_repeated_passages(d),
    lambda d: personal_data.find_personal_data(d), lambda d: personal_data.mask_personal_data(d),
    lambda d: language_model.score_texts(d, language_model.fit_trigrams(d)),
    lambda d: language_id.identify_languages(d, language_id.fit_languages(d.withColumn("lang", F.lit("en"))))])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_are_runs_between_ascii_spaces():
    texts = ["A  b\x0bc", None, "", "É x\x1cy"]
    words = split_words([t.encode() if t else None for t in texts])
    assert np.diff(words.bounds).tolist() == [3, 0, 0, 1]
    assert words.hash[0] == split_words([b"x a"]).hash[1]
