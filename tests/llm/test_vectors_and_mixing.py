"""Vector operators, source mixing and the pipeline stages on small made-up rows."""

import numpy as np
import pytest

import corpus_pipeline
from gaugeworks.llm import mixing, top_k, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors(spark, n=300, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 8))
    x[100:160] = x[100] + rng.normal(size=(60, 8)) * 0.15      # a dense group
    x[200:220] = x[200]                                        # exact copies
    rows = [(i, [float(np.float32(c)) for c in v], i % 2 if i < 100 else 0, "") for i, v in enumerate(x)]
    odd = [(1000, None, 0, ""), (1001, [], 0, ""), (1002, [0.0] * 8, 0, ""), (1003, [float("nan")] + [1.0] * 7, 0, ""),
           (1004, rows[0][1], None, ""), (None, rows[0][1], 0, ""), (1005, [1.0] * 3, 0, ""), rows[5]]
    return spark.createDataFrame(rows + odd, SCHEMA), rows


def test_vector_links_equal_brute_force(spark):
    table, rows = vectors(spark)
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    group = vector_duplicates._groups(linked)
    got = vector_duplicates.near_duplicate_vectors(table).collect()
    assert len(got) == 308
    for r in got:
        if r["vec_id"] is None:
            assert r["component_id"] is None and not r["kept"]
        elif r["vec_id"] >= 1000:
            assert (r["n_links"], r["component_id"], r["kept"]) == (0, r["vec_id"], True)
        else:
            i = r["vec_id"]
            assert (r["n_links"], r["component_id"]) == (linked[i].sum() - 1, group[i])


def test_links_in_a_crowded_label_larger_than_the_window(spark):
    # Pairs at a cosine just above the limit among vectors that are all much alike.
    rng = np.random.default_rng(4)
    n, size = 5 * vector_duplicates.WINDOW, 192
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    mixed = lambda x, share: unit(share ** 0.5 * x + (1 - share) ** 0.5 * unit(rng.normal(size=(n, size))))
    centre = mixed(np.eye(size)[:1], 0.95)
    x = np.concatenate([mixed(centre, 0.936), mixed(centre, 0.936)]).astype(np.float32)
    exact = unit(x.astype(float))
    linked = np.concatenate([part @ exact.T >= 0.93 for part in np.array_split(exact, 8)])
    table = spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(x)], SCHEMA)
    got = {r["vec_id"]: r["n_links"] for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert n < linked.sum() - 2 * n < 4 * n
    assert [got[i] for i in range(2 * n)] == (linked.sum(axis=1) - 1).tolist()


def test_top_k_equals_brute_force_with_ties(spark):
    table, rows = vectors(spark)
    usable = top_k.usable_vectors(table)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k.top_k(
        usable.where("vec_id % 10 = 0"), usable, 7).collect()}
    table = dict((r[0], np.array(r[1])) for r in rows) | {1004: np.array(rows[0][1]), 1002: np.zeros(8)}
    for q in [i for i in table if i % 10 == 0]:
        best = sorted((-float(table[q] @ v), i) for i, v in table.items() if i != q)[:7]
        assert [got[q, k + 1][0] for k in range(7)] == [i for _, i in best] or np.allclose(
            [got[q, k + 1][1] for k in range(7)], [-s for s, _ in best])


def test_few_candidates_give_fewer_rows(spark):
    usable = top_k.usable_vectors(spark.createDataFrame([(0, [1.0], 0, ""), (1, [2.0], 0, "")], SCHEMA))
    assert [tuple(r) for r in top_k.top_k(usable.where("vec_id = 0"), usable, 5).collect()] == [(0, 1, 1, 2.0)]
    assert top_k.top_k(usable.where("false"), usable.where("false"), 5).collect() == []


def test_targets_share_the_excess():
    got = mixing.source_targets({"a": 100, "b": 10, "c": 1000}, {"a": 1, "b": 2, "c": 3}, 1110)
    assert got["b"] == 30 and got["a"] == pytest.approx(270) and got["c"] == pytest.approx(810)


def test_flow_reroutes_before_repeating():
    # Source a can only use the shared supply, so b has to take its own.
    taken = mixing.flow({("a", "b"): 100, ("b",): 100}, {"a": 100, "b": 100})
    assert taken == {("a", "b"): 100, ("b",): 100}
    taken = mixing.flow({("a",): 10, ("b",): 100}, {"a": 25, "b": 50})
    assert taken == {("a",): 25, ("b",): 50}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, 5 + i % 7, ["abc"[min(i % 10, 2)]] if i % 50 else [None]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, size long, sources array<string>")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == 3001 and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    taken, target = {}, {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        if r["sources"]:
            taken[r["sources"][0]] = taken.get(r["sources"][0], 0) + r["taken"]
            target[r["sources"][0]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 12 for s in target)


def test_language_stage_without_any_known_language(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "12 !", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_pipeline_stages_keep_clean_documents(spark):
    # Invented documents; the address is made up.
    body = lambda i: " ".join(f"t{i}x{k}" for k in range(40))
    rows = [(i, body(i), "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(30, body(1) + " more", "en", "s0", 1), (31, "12 34 !", "en", "s0", 1), (32, None, None, None, None),
             (33, body(33) + " joe@example.com", None, "s1", 1), (None, body(34), "en", "s2", 1), rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.count() == 34 and kept.columns == docs.columns
    once = corpus_pipeline.one_of_each_group(spark, kept, "")
    assert once.count() == 32 and once.columns == docs.columns
    masked = corpus_pipeline.without_personal_data(spark, once, "")
    assert [r["text"][-8:] for r in masked.where("doc_id = 33").collect()] == [" <email>"] and masked.count() == 32
    mixed = corpus_pipeline.to_target_weights(spark, masked, "")
    assert mixed.columns == docs.columns and mixed.count() > 20
    last = corpus_pipeline.tokens(spark, mixed, "").collect()
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in last)
