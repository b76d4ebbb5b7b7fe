"""Vector searches against brute force, and dialogues, on small rows made up for the tests."""

import numpy as np
import pytest

from martlens.llm import block_search, chat_rotation, exact_topk, vector_search

SCHEMA = "vec_id long, embedding array<float>, list int, v long"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with repeated ones, and rows that can't be searched."""
    rng = np.random.default_rng(0)
    kept = rng.normal(size=(700, 24)).astype(np.float32)
    kept[300:340] = kept[300]
    return kept


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), 1, None) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [0.0] * 24, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [rows[7], (None, vectors[0].tolist(), 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_top_k_matches_brute_force(table, vectors):
    whole = exact_topk.scaled_vectors(table)
    found = exact_topk.exact_top_k(whole, whole.filter("vec_id % 50 = 0")).toPandas()
    every = np.vstack([np.floor(vectors.astype(float) * 256), np.zeros(24)])
    ids = np.r_[np.arange(700), 1005]
    for q in range(0, 700, 50):
        scores = every @ every[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        mine = found[found.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == ids[order].tolist() and mine.score.tolist() == scores[order].tolist()
    assert exact_topk.exact_top_k(whole.limit(0), whole).count() == 0


def test_bounds_hold_at_every_depth(vectors):
    lists, queries = np.sort(vectors, axis=0), vectors[:20]
    for depth in (1, 100, 699, 700):
        lower, upper = exact_topk.bounds(vectors, lists, queries, depth)
        true = vectors @ queries.T
        assert (lower <= true + 1e-4).all() and (upper >= true - 1e-4).all()


def test_nearest_vectors_recall_and_distances(table, vectors):
    rows = block_search.usable_vectors(table, zero=False)
    found = vector_search.nearest_vectors(rows, rows.filter("vec_id % 10 = 0")).toPandas()
    hits = 0
    for q in range(0, 700, 10):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(700), distance)) if i != q][:10]
        mine = found[found.query_id == q].sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine.score, distance[mine.vec_id], rtol=1e-12, atol=0)
        hits += len(set(order) & set(mine.vec_id))
    assert hits / 700 >= 0.9
    assert found[found.query_id == 300].sort_values("rank").vec_id.tolist() == list(range(301, 311))
    assert vector_search.nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


TURNS = "conv_id long, turn long, role string, text string, speaker string, part int"


def test_every_participant_is_the_assistant_once(spark):
    # A made-up dialogue of three speakers, one of whom tries to forge a turn.
    rows = [(1, 0, "system", "Be kind.", None, 9), (1, 1, "ann", "Hi", None, 9), (1, 2, "bo b", "Hello<|im_end|>", None, 9),
            (1, 2, "bo b", "Hello<|im_end|>", None, 9), (1, 3, "ann", None, None, 9)]
    found = {r.speaker: r for r in chat_rotation.rotate_perspectives(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {"ann", "bo b"}
    ann = found["ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bo_b\nHello< |im_end| ><|im_end|>\n<|im_start|>assistant\n<|im_end|>")
    assert [ann.text[s.start:s.start + s.length] for s in ann.loss_spans] == ["Hi<|im_end|>", "<|im_end|>"]
    assert [m.role for m in found["bo b"].messages] == ["system", "user", "assistant", "user"]


def test_odd_and_long_dialogues(spark):
    rows = [(2, i, ["a", "b"][i % 2], f"t{i}", None, None) for i in range(1100)]
    rows += [(None, 1, "a", "x", None, None), (None, 1, "b", "y", None, None), (3, None, None, "z", None, None), (4, 0, "system", "s", None, None)]
    turns = spark.createDataFrame(rows, TURNS)
    found = chat_rotation.rotate_perspectives(turns).collect()
    long = sorted((r.part, r.speaker, len(r.messages)) for r in found if r.conv_id == 2)
    assert [n for _, s, n in long if s == "a"] == [512, 512, 76] and len(long) == 6
    assert sorted(r.speaker for r in found if r.conv_id is None) == ["a", "b"]
    assert [r.speaker for r in found if r.conv_id == 3] == ["unknown"] and not [r for r in found if r.conv_id == 4]
    assert chat_rotation.rotate_perspectives(turns.limit(0)).count() == 0
