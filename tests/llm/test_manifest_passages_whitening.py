import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.llm import merkle_manifest, repeated_passages, whitening

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


# -- manifest -------------------------------------------------------------------


def levels_above(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([H(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        found.append((level[at ^ 1] if at ^ 1 < len(level) else "", at % 2))
        at //= 2
    return found


def proofs(rows):
    """Plain version of verify_rows for rows (tree, key, leaf, received)."""
    names = sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    groups = {n: sorted((r for r in rows if r[0] == n), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for n in names}
    trees = {n: levels_above([r[2] for r in g]) for n, g in groups.items()}
    top, found = levels_above([trees[n][-1][0] for n in names]), []
    for number, name in enumerate(names):
        for at, (_, key, leaf, received) in enumerate(groups[name]):
            way, folded = siblings(trees[name], at) + siblings(top, number), received
            for other, right in way:
                folded = H(other, folded) if right else H(folded, other)
            found.append((key, leaf, trees[name][-1][0], top[-1][0], H(*(o for o, _ in way)), folded, folded == top[-1][0]))
    return found


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 2}, {None: 3, "": 1, "a": 700}, {f"g{i}": 1 + i % 3 for i in range(300)}, {"é": 256, "z": 257, None: 255},
])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(name, key, H(f"{name}{key}"), H(f"{name}{key}", "x" * (key % 5 == 0))) for name, n in sizes.items() for key in range(n)]
    rows += rows[:1]  # a repeated row is a leaf of its own
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "tree string, key long, leaf string, received string").withColumn("hash", F.lit("kept")).withColumn("node", F.lit(1))
    got = merkle_manifest.verify_rows(df.withColumn("doc", F.col("key")))
    assert got.columns[:3] == ["hash", "node", "doc"]
    assert sorted(tuple(r)[2:] for r in got.collect()) == sorted(proofs(rows))


def test_manifest_of_null_keys_and_of_nothing(spark):
    kind = "tree string, key long, leaf string, received string"
    rows = [("a", None, H("1"), H("1")), ("a", None, H("2"), H("3")), ("a", -5, H("4"), H("4"))]
    got = merkle_manifest.verify_rows(spark.createDataFrame(rows, kind)).select("leaf", "folded_root", "verified").collect()
    assert sorted(map(tuple, got)) == sorted((p[1], p[5], p[6]) for p in proofs(rows))
    assert merkle_manifest.verify_rows(spark.createDataFrame([], kind)).collect() == []


def test_record_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([("ab", "c", None), ("a", "bc", None), ("é", "", 12), (None, None, None)], "a string, b string, n long")
    got = [r[0] for r in rows.select(merkle_manifest.record_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [H("2:ab1:c-"), H("1:a2:bc-"), H("2:é0:2:12"), H("---")]


# -- repeated passages ------------------------------------------------------------


def cut_plainly(docs, window):
    seen, found = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        found[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
    return found


@pytest.mark.parametrize("window", [4, 20])
@pytest.mark.parametrize("chunk", [400, 10_000_000])
def test_passages_equal_plain_search(spark, monkeypatch, window, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    monkeypatch.setattr(repeated_passages, "RANGE", chunk * 3)
    chance = random.Random(window)
    passages = [[chance.choice("abcdefgh") * chance.randint(1, 12) for _ in range(chance.randint(window - 2, 3 * window))] for _ in range(12)]
    docs = [(i * 7 - 100, chance.choice([" ", "\n\t "]).join(
        w for _ in range(chance.randint(0, 6)) for w in (chance.choice(passages) if chance.random() < 0.6 else [f"w{chance.random()}"] * 3)))
        for i in range(80)]
    docs += [(1000, None), (1001, ""), (1002, "x " * 5 * window), (1003, "Case " * window), (1004, "case " * window), (1005, "  é " * window)]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("chunk", F.lit(3)).withColumn("place", F.lit("kept out"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.without_repeats(df, window).collect()}
    assert got == cut_plainly(docs, window)


def test_passages_of_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text), (5, text), (None, text), (None, None), (7, "short text"), (8, "short text")]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 30, 30), (5, 30, 0), (5, 30, 30), (7, 2, 0), (8, 2, 0)]
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# -- whitening --------------------------------------------------------------------


def test_counts_and_leading_eigenvectors_agree_with_full_solver():
    chance = np.random.default_rng(5)
    turn = np.linalg.qr(chance.standard_normal((30, 30)))[0]
    for spectrum in (chance.uniform(0, 9, 30), [4.0] * 3 + [2.0, 1.0] + [0.5] * 25, [3.0, 1.0] + [0.0] * 28, [0.0] * 30):
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert whitening.count_below(matrix, 1.5) == np.sum(np.array(spectrum) < 1.5)
        values, vectors = whitening.leading_eigenvectors(matrix, 8)
        expected = np.sort(spectrum)[::-1][:8]
        assert np.allclose(values, expected[expected > 0], atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    chance = np.random.default_rng(2)
    rows = (chance.standard_normal((500, 6)) @ chance.uniform(-40, 40, (6, 6))).astype(int) + 1_000_000
    rows = np.vstack([rows, rows[:20]])  # repeated rows count again
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None), (901, [1, 2]), (902, [])], "component_of long, vector array<long>")
    vectors = whitening.of_one_length(df)
    learnt = whitening.fit_whitening(vectors, 4)
    got = whitening.whiten(vectors, learnt).toPandas()
    assert learnt.n == len(rows) and learnt.sums == tuple(rows.sum(axis=0))
    table = got.pivot_table(index="component_of", columns="component", values="whitened").to_numpy()
    assert table.shape == (520, 4)
    assert np.allclose(np.cov(table.T, bias=True), np.eye(4), atol=1e-10) and got["identity_error"].max() < 1e-10
    spectrum = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    assert np.allclose(got.groupby("component")["explained"].first(), spectrum[:4] / spectrum.sum())


def test_whitening_without_variance_or_rows(spark):
    kind = "vec_id long, vector array<long>"
    for rows in ([], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])], [(1, None)]):
        vectors = whitening.of_one_length(spark.createDataFrame(rows, kind))
        found = whitening.whiten(vectors, whitening.fit_whitening(vectors))
        assert found.columns == ["vec_id", "vector", "component", "whitened", "explained", "identity_error"] and found.collect() == []
