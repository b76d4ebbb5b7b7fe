"""Training-data operators on small documents made up for the tests."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlens.llm import language_id, license_scan, near_duplicates, packing, source_mixing, text_likelihood, toxicity
from martlens.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, key string"


def documents(spark, rows):
    """Documents with two more columns whose names operators also use inside."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", None) for r in rows], SCHEMA).repartition(3)


def sentence(rng, n, words=None):
    words = words or [f"w{i}" for i in range(400)]
    return " ".join(rng.choice(words, n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty and blank texts, null sources, a very long text and a repeated row."""
    rng = np.random.default_rng(1)
    long = sentence(rng, 30_000)
    return [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", None), (4, long, "en", "a"), (5, long, "en", "b"),
            (6, "One two.", "fr", "a"), (6, "One two.", "fr", "a"), (7, "ÉÀ ñ 漢字 😀", None, "b"), (8, sentence(rng, 50), "en", "b")]


def test_words_split_on_ascii_white_space_and_ignore_ascii_case():
    found = split_words(["The cat x", None, "THE  extraordinarily-long-word", "extraordinarily-long-word É"])
    assert np.diff(found.bounds).tolist() == [2, 0, 2, 2]
    assert found.hashes[0] == found.hashes[2] and found.hashes[3] == found.hashes[4]
    assert len(set(found.hashes.tolist())) == 4


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows, texts = [], {}
    for group in range(12):
        base = sentence(rng, 200).split()
        for copy in range(6):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.integers(200)] = f"new{rng.integers(10**6)}"
            texts[len(texts)] = " ".join(words)
    shared = sentence(rng, 60)
    for _ in range(20):
        texts[len(texts)] = sentence(rng, 150) + " " + shared
    rows = [(i, t, "en", "a") for i, t in texts.items()]
    found = dict(near_duplicates.near_duplicate_classes(documents(spark, rows)).select("doc_id", "class_id").collect())
    runs = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    for a in runs:
        for b in range(a):
            same = len(runs[a] & runs[b]) / len(runs[a] | runs[b])
            assert same < 0.8 or found[a] == found[b]
            assert found[a] != found[b] or a // 6 == b // 6, "unlike documents share a class"


def edited(rng, words, edits):
    """``words`` with as many of them replaced by new ones, far enough apart to change five runs each."""
    words = list(words)
    for place in rng.choice(len(words) // 10 - 1, edits, replace=False) * 10 + 5:
        words[place] = f"new{rng.integers(10**9)}"
    return " ".join(words)


def test_near_duplicates_are_decided_exactly_at_the_threshold(spark):
    rng = np.random.default_rng(12)
    rows, alike = [], {}
    for i in range(0, 240, 2):
        # 900 runs, of which 100 (similarity 0.8) or 105 (0.791) differ.
        base = sentence(rng, 904, [f"w{k}" for k in range(5000)]).split()
        alike[i] = i % 4 == 0
        rows += [(i, " ".join(base), "en", "a"), (i + 1, edited(rng, base, 20 if alike[i] else 21), "en", "a")]
    assert near_duplicates.exact_similarity(*(near_duplicates.plain_runs([r[1]]) for r in rows[:2]))[0] == pytest.approx(0.8)
    found = dict(near_duplicates.near_duplicate_classes(documents(spark, rows)).select("doc_id", "class_id").collect())
    assert not [i for i in alike if found[i] != found[i + 1] and alike[i]], "close pairs are lost"
    assert not [i for i in alike if found[i] == found[i + 1] and not alike[i]], "unlike pairs share a class"


@pytest.mark.parametrize("crowd", [2_048, 40])
def test_every_close_pair_of_a_large_bucket_joins_its_classes(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng = np.random.default_rng(13)
    # Texts of one kind are surely alike; kinds 2k and 2k + 1 are estimated near the threshold, and alike for even k only.
    kinds = np.repeat(rng.integers(0, 256, (20, 128), np.uint8), 2, axis=0)
    kinds[1::2, :19] ^= 255
    words = [sentence(rng, 204, [f"w{k}" for k in range(5000)]).split() for _ in range(20)]
    texts = [" ".join(w) if i % 2 == 0 else edited(rng, w, 4 if i % 4 == 1 else 9) for i, w in enumerate(np.repeat(words, 2, axis=0).tolist())]
    kind, component = rng.integers(0, 40, 700), np.where(rng.random(700) < 0.5, 0, rng.integers(1, 700, 700))
    spots = spark.createDataFrame([(i, 5) for i in range(700)], "text_id long, bucket long")
    signatures = spark.createDataFrame([(i, bytearray(kinds[k].tobytes()), [i + 9, 5]) for i, k in enumerate(kind.tolist())],
                                       "text_id long, sketch binary, bands array<long>")
    wordings = spark.createDataFrame([(i, texts[k]) for i, k in enumerate(kind.tolist())], "text_id long, text string")
    found = spark.createDataFrame([(i, 1000 + c) for i, c in enumerate(component.tolist())], "node long, component long")
    links = near_duplicates._links_across(spots, signatures, wordings, found, 0.8).collect()
    assert len(links) < 700 * (1 if crowd > 700 else 20)

    def groups(pairs):
        group = 1000 + component
        for a, b in pairs:
            group = np.where(group == group[b], group[a], group)
        return np.unique(group, return_inverse=True)[1].tolist()

    pairs = [(a, b) for b in range(700) for a in range(b) if kind[a] == kind[b] or (kind[a] // 2 == kind[b] // 2 and kind[a] // 2 % 2 == 0)]
    first = lambda g: [g.index(x) for x in g]
    assert first(groups([(r.a, r.b) for r in links])) == first(groups(pairs))


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    times = near_duplicates.throw_darts(np.r_[elements, elements], np.repeat([0, 1], 300), np.r_[a, b], 2, 4096)
    assert abs((times[0] == times[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100)], "a long, b long")
    found = dict(near_duplicates.components(edges).collect())
    assert {found.get(i, i) for i in range(1, 41)} == {1} and found[101] == 100


def test_near_duplicates_with_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    found = near_duplicates.near_duplicate_classes(docs).toPandas()
    assert sorted(found.doc_id) == sorted(r[0] for r in odd_rows)
    assert dict(zip(found.doc_id, found.class_id))[5] == 4 and (found.class_id == found.doc_id).sum() == 8
    kept = near_duplicates.one_per_class(docs)
    # Of the long text's two copies and the repeated row, one stays each.
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_unnamed_documents(spark):
    rng = np.random.default_rng(20)
    one, two = sentence(rng, 80), sentence(rng, 90)
    rows = [(3, one, "en", "a"), (3, two, "en", "a"), (None, one, "en", "b"), (None, sentence(rng, 70), "fr", "a"), (9, two, "en", "a")]
    docs = documents(spark, rows + rows)
    assert sorted((r.doc_id or 0, len(r.text.split())) for r in near_duplicates.one_per_class(docs).collect()) == [(0, 70), (3, 80), (3, 90)]
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted(map(tuple, found)) == [(3, 3)] * 4 + [(9, 3)] * 2


def brute_targets(sizes, weights, most):
    """Share out, bound, share the excess again, until none is above."""
    bounded, total = {}, sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in bounded}
        left = total - sum(bounded.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s, x in share.items() if x > most * sizes[s]}
        if not over:
            return {**bounded, **share}
        bounded |= over


def test_source_targets_match_repeated_sharing(spark):
    rng = np.random.default_rng(4)
    for n in (1, 2, 9):
        names = [f"s{i:02}" for i in range(n - 1)] + [None]
        sizes = {s: int(x) for s, x in zip(names, rng.integers(1, 10_000, n) ** rng.choice([1, 2], n))}
        weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_mixing.source_targets(rows).collect()}
        assert found == pytest.approx(brute_targets(sizes, weights, 3))


def test_mix_comes_within_a_document_of_each_target(spark):
    rng = np.random.default_rng(5)
    rows = [(i, sentence(rng, int(rng.integers(1, 90))), "en", ["a", "a", "a", "b", None][i % 5]) for i in range(1500)]
    docs = documents(spark, rows)
    found = source_mixing.mix_sources(docs).toPandas()
    assert len(found) == 1500 and found.copies.between(0, 3).all()
    for _, source in found.groupby("source", dropna=False):
        assert abs((source["size"] * source.copies).sum() - source.target.iloc[0]) <= source["size"].max()
    again = source_mixing.mix_sources(docs.repartition(7)).toPandas()
    key = ["source", "doc_id"]
    pd.testing.assert_frame_equal(found.sort_values(key, ignore_index=True), again.sort_values(key, ignore_index=True))
    assert source_mixing.take_mixed(docs).count() == found.copies.sum()


def test_blocks_stay_small_at_every_level_of_a_large_source(spark):
    n = 3_000_000
    level = spark.range(n).select(source_mixing.first_block(F.xxhash64("id"), F.lit(n)).alias("block"))
    for step in range(1, source_mixing.LEVELS + 1):
        sizes = level.groupBy("block").count()
        assert sizes.agg(F.max("count")).first()[0] < 400
        level = sizes.select(source_mixing.block_above(F.col("block"), step).alias("block"))
    assert sizes.count() == 1


def test_mix_with_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    found = source_mixing.mix_sources(docs).toPandas()
    assert len(found) == 8 and found["size"].sum() == sum(len((r[1] or "").encode().split()) for r in odd_rows)
    assert source_mixing.take_mixed(docs).columns == docs.columns
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("mean", [200, 1200, 2500])
def test_packing_plan_is_near_the_lower_bound(mean):
    lengths = np.minimum(np.random.default_rng(mean).exponential(mean, 20_000).astype(int) + 1, 4096)
    values, counts = np.unique(lengths, return_counts=True)
    runs, sequences = packing.plan_packing(dict(zip(values.tolist(), counts.tolist())))
    assert runs[:, 2].sum() == len(lengths) and sequences <= 1.04 * lengths.sum() / 4096 + 1


def test_packing_round_trip(spark, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack(documents(spark, odd_rows), path).toPandas()
    reader = Tokenizer.from_file(path)
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*reader.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = found[found.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert pieces.length.sum() == len(ids)
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset.to_numpy() == np.r_[0, sequence.length.cumsum()[:-1]]).all() and sequence.length.sum() <= 4096
    assert packing.pack(documents(spark, odd_rows).limit(0), path).count() == 0


def test_toxicity_learns_sentences_from_document_labels(spark, odd_rows):
    rng = np.random.default_rng(6)
    # "grumble" stands for an insult, made up for the test.
    rows, labels = [], []
    for i in range(600):
        parts = [sentence(rng, 8) for _ in range(5)]
        if i % 4 == 0:
            parts[i % 5] += f" grumble{rng.choice(['s', 'd', 'r'])} " + sentence(rng, 3)
        rows.append((i, ". ".join(parts) + ".", "en", "a"))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, rows)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int").filter("doc_id < 400"))
    found = docs.filter("doc_id >= 400").select("doc_id", "text", toxicity.toxicity_scorer(model)("text").alias("t")).collect()
    assert np.mean([(r.t.score >= 0.5) == (r.doc_id % 4 == 0) for r in found]) > 0.97
    spans = [r.text[s.start:s.start + s.length] for r in found if r.doc_id % 4 == 0 for s in r.t.sentences]
    assert spans and np.mean(["grumble" in s for s in spans]) > 0.95
    scores = {r.doc_id: r.s for r in documents(spark, odd_rows).select("doc_id", toxicity.toxicity_scorer(model)("text")["score"].alias("s")).collect()}
    assert scores[1] == scores[2] == 0 and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_without_labels(spark, odd_rows):
    none = spark.createDataFrame([(4, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, odd_rows), none)
    assert model.score(["A text."])[0][0] < 0.5


def test_language_of_documents_and_pages(spark, odd_rows):
    rng = np.random.default_rng(7)
    english, german = "the and of with that have this from".split(), "der und nicht ein über schön für auch".split()
    rows = [(100 + i, sentence(rng, 30, english if i % 2 else german), "en" if i % 2 else "de", "a") for i in range(200)]
    docs = documents(spark, rows + odd_rows)
    kept = language_id.in_known_language(docs)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns and {r[0] for r in rows} <= ids and not {1, 2, 3} & ids
    languages, chance = language_id.fit_languages(docs.filter("doc_id >= 100"))
    pages = spark.createDataFrame([
        (1, "https://x.example.de/a", "<html lang='de-AT'><script>the and of</script><p>der und nicht</p></html>"),
        (2, None, "<p>the and of with that</p>"), (3, "http://x.example.de", "<html lang=de><p>12</p>"), (4, "no address", None)],
        "page_id long, url string, html string")
    found = {r.id: r.lang for r in language_id.identify_languages(language_id.page_evidence(pages), languages, chance).collect()}
    assert found == {1: "de", 2: "en", 3: "de", 4: "und"}
    assert language_id.in_known_language(docs.limit(0)).count() == 0


def test_rare_languages_are_known(spark):
    rng = np.random.default_rng(11)
    english, russian = "the and of with that have this from".split(), "это что как для они был если только".split()
    rows = [(i, sentence(rng, 30, english), "en", "a") for i in range(1500)]
    rows += [(2000 + i, sentence(rng, 30, russian), "ru", "a") for i in range(3)] + [(3000, "12", "und", "a")]
    docs = documents(spark, rows)
    languages, chance = language_id.fit_languages(docs, most=40)
    assert languages == ["en", "ru", "und"]
    found = language_id.identify_languages(language_id.document_evidence(docs), languages, chance)
    assert {(r.lang, r.text_lang) for r in found.filter("id between 2000 and 2999").collect()} == {("ru", "ru")}


def test_wrong_declarations_make_no_language(spark):
    rng = np.random.default_rng(12)
    words = {"en": "the and of with that have this from".split(), "de": "der und nicht ein über schön für auch".split()}
    rows = [(i, sentence(rng, 30, words["de" if i % 3 else "en"]), "de" if i % 3 else "en", "a") for i in range(300)]
    # Wrong codes, made up for this test: one on German texts, one on both languages, a second name of English, one without letters.
    rows += [(1000 + i, sentence(rng, 30, words["de"]), "zz", "a") for i in range(7)]
    rows += [(2000 + i, sentence(rng, 30, words["de" if i % 2 else "en"]), "xx", "b") for i in range(8)]
    rows += [(3000 + i, sentence(rng, 30, words["en"]), "eng", "b") for i in range(20)] + [(4000, "12", "qq", "b")]
    docs = documents(spark, rows)
    languages, chance = language_id.fit_languages(docs)
    assert languages == ["de", "en", "und"]
    found = {r.id: r.lang for r in language_id.identify_languages(language_id.document_evidence(docs), languages, chance).collect()}
    assert {found[1000 + i] for i in range(7)} == {"de"} and {found[3000 + i] for i in range(20)} == {"en"}
    assert [found[2000 + i] for i in range(8)] == ["en", "de"] * 4


def test_packing_keeps_its_word_table_small():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    table, plain = packing._WordIds(path), packing._WordIds(path)
    table.MOST = 50_000
    # Made-up words, some of them long.
    texts = [" ".join(f"the w{i * 50 + k}{'ab' * (k % 9 * 20)}," for k in range(50)) for i in range(20)]
    for text in texts:
        assert table.of(text) == plain.of(text)
        assert sum(len(word) + len(ids) for word, ids in table.items()) <= table.MOST
    assert 1 < len(table) < len(plain) / 4


def test_text_likelihood_expands_one_slice_of_a_range_at_a_time(monkeypatch):
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 5_000, np.uint64))
    rows = text_likelihood._by_range(keys, 2, counts=np.ones(len(keys), "<u4"))
    most, expand = [], text_likelihood.expand
    monkeypatch.setattr(text_likelihood, "expand", lambda data, kind: most.append(len(expand(data, kind))) or expand(data, kind))
    found = [every for part in (0, 1) for every, *_ in text_likelihood._slices(rows[rows.part == part], counts="<u4")]
    assert np.array_equal(np.concatenate(found), keys)
    assert max(most) < len(keys) / 2 / text_likelihood.SLICES * 1.5


def test_text_likelihood_counts_every_training_token(spark, odd_rows):
    rng = np.random.default_rng(8)
    rows = odd_rows + [(10 + i, sentence(rng, 60), "en", "a") for i in range(300)]
    docs = documents(spark, rows).withColumn("held_out", F.col("doc_id") % 10 == 0)
    found = text_likelihood.score_texts(docs).toPandas()
    words = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    seen = Counter(w for i, t, *_ in rows if i % 10 for w in words(t))
    total = sum(seen.values())
    assert len(found) == len(rows) and set(found.train_tokens) == {total}
    text = {r[0]: r[1] for r in rows}
    for r in found.itertuples():
        mine = words(text[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(mine), sum(seen[w] > 0 for w in mine))
        assert r.base_score == pytest.approx(sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in mine))
    assert text_likelihood.score_texts(docs.limit(0)).count() == 0


def test_text_likelihood_matches_a_plain_version_whose_chances_sum_to_one(spark):
    rng = np.random.default_rng(19)
    rows = [(i, sentence(rng, 15, ["the", "cat", "sat", "on", "a", "mat", "running", "mats", "Dogs", "barked"]), "en", "a") for i in range(24)]
    rows.append((30, "the unheard-of cat", "en", "a"))
    held = lambda i: i % 6 == 0
    read = {i: text_likelihood.read_tokens([t]) for i, t, *_ in rows}
    tokens = {i: [*t.lower().split(), "<end>"] for i, t, *_ in rows}
    kind = {w: int(c) for i in tokens for w, c in zip(tokens[i], read[i].classes, strict=True)}
    kinds = range(text_likelihood.CLASSES)

    # Class weights: one update from counts, one along the gradient.
    training = [(kind[w], [int(f) for f in fs]) for i in tokens if not held(i) for w, fs in zip(tokens[i], read[i].features, strict=True)]
    met = Counter((c, f) for c, fs in training for f in fs)
    by_class, by_feature = Counter(c for c, fs in training for _ in fs), Counter(f for _, fs in training for f in fs)
    share = [(by_class[c] + 1) / (sum(by_class.values()) + len(kinds)) for c in kinds]
    weight = {(c, f): np.log((met[c, f] + 10 * share[c]) / (by_feature[f] + 10) / share[c]) / 2 for c in kinds for f in by_feature}

    def class_chances(features):
        odds = [share[c] * np.exp(sum(weight.get((c, f), 0) for f in features)) for c in kinds]
        return [o / sum(odds) for o in odds]
    expected = Counter()
    for _, features in training:
        for c, p in enumerate(class_chances(features)):
            for f in features:
                expected[c, f] += p
    weight = {(c, f): w + np.log((met[c, f] + 20) / (expected[c, f] + 20)) / 2 for (c, f), w in weight.items()}

    # Words within a class: a softmax of their shares and of weights for what has followed the word before, whose
    # optimum expects each weighted pair 0.75 times less than it occurs and the rest in proportion to their shares.
    seen = Counter(w for i in tokens if not held(i) for w in tokens[i])
    followed = Counter(p for i in tokens if not held(i) for p in zip(["<begin>", *tokens[i]], tokens[i]))

    def word_chance(before, word, c):
        own = [w for w in seen if kind[w] == c]
        plain = {w: (seen[w] + 0.1) / (sum(seen[v] for v in own) + 0.1 * (len(own) + 1)) for w in [*own, word]}
        after = sum(followed[before, w] for w in own)
        if not after:
            return plain[word]
        expected = lambda w, scale: max(followed[before, w] - 0.75, scale * plain[w])
        low, high = 0, after
        for _ in range(100):
            scale = (low + high) / 2
            total = sum(expected(w, scale) for w in own) + scale * (1 - sum(plain[w] for w in own))
            low, high = (scale, high) if total < after else (low, scale)
        return expected(word, scale) / after

    found = text_likelihood.score_texts(documents(spark, rows).withColumn("held_out", F.col("doc_id") % 6 == 0)).collect()
    for r in found:
        total = 0
        for before, word, features in zip(["<begin>", *tokens[r.doc_id]], tokens[r.doc_id], read[r.doc_id].features):
            chances = class_chances([int(f) for f in features])
            total += np.log10(chances[kind[word]] * word_chance(before, word, kind[word]))
            # All words that may come next, and in each class one never seen.
            every = [(w, kind[w]) for w in seen] + [("<new>", c) for c in kinds]
            assert sum(chances[c] * word_chance(before, w, c) for w, c in every) == pytest.approx(1)
        assert r.score == pytest.approx(total, rel=1e-5)


def test_text_likelihood_is_the_same_however_texts_are_dealt_to_blocks(spark, monkeypatch):
    rng = np.random.default_rng(20)
    rows = [(i if i else None, sentence(rng, 40), "en", "a") for i in range(200)]
    docs = documents(spark, rows).withColumn("held_out", F.crc32("text") % 5 == 0)
    batches = [docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("nameless"), "text", "held_out").toPandas()]
    monkeypatch.setattr(text_likelihood, "BLOCK", 2_000)
    monkeypatch.setattr(text_likelihood, "pieces", lambda texts: (slice(i, min(i + 7, len(texts))) for i in range(0, len(texts), 7)))
    blocks = pd.concat(list(text_likelihood._packed(iter(batches))), ignore_index=True).assign(block=lambda b: range(len(b)))
    assert len(blocks) > 10
    results = []
    for ranges in (1, 5):
        counted = pd.concat(list(text_likelihood._count_words(ranges)(iter([blocks]))))
        words = pd.concat([text_likelihood._add_words(k, g) for k, g in counted.groupby(["part"])])
        tokens, distinct = (np.sum(list(words[c].dropna()), axis=0) for c in ("tokens", "distinct"))
        counted = pd.concat([text_likelihood._count_pairs(ranges)(blocks[blocks.block == b], words[words.block == b]) for b in blocks.block])
        pairs = pd.concat([text_likelihood._train_pairs(tokens, distinct)(k, g) for k, g in counted.groupby(["part"])])
        answers = pd.concat([words.assign(kind="word"), pairs.assign(kind="pair")])
        model = text_likelihood.first_model(np.zeros((text_likelihood.CLASSES, text_likelihood.ROWS)))
        score = text_likelihood._score_block(model, tokens, distinct)
        results.append(pd.concat([score(blocks[blocks.block == b], answers[answers.block == b]) for b in blocks.block]))
    assert results[0].doc_id.isna().sum() == 1 and len(results[0]) == 200
    one, many = (r.sort_values("doc_id")[["n_tokens", "n_known", "base_score", "score"]].to_numpy(float) for r in results)
    assert np.allclose(one, many)


def test_pair_weights_leave_no_gradient():
    # One word before with 8 tokens of a class of four known words, and one without training tokens.
    row, count = np.array([0, 0, 0, 1]), np.array([5, 2, 1, 0])
    share, never_seen = np.array([0.1, 0.2, 0.6, 0.3]), np.full(4, 0.001)
    chance = text_likelihood.within_class(row, count, share, never_seen)
    # The third pair occurs less often than its share alone lets expect, so it needs no weight.
    scale = (8 - 4.25 - 1.25) / (1 - 0.1 - 0.2)
    assert chance == pytest.approx([4.25 / 8, 1.25 / 8, scale * 0.6 / 8, 0.3])
    assert chance[2] / share[2] == pytest.approx((1 - chance[:3].sum()) / (1 - share[:3].sum()))


def test_language_model_beats_word_shares_on_held_out_texts(spark):
    rng = np.random.default_rng(9)
    kinds = [[f"{a}{e}" for a in "bcdfgh" for e in ends] for ends in (("ung", "lich", "keit"), ("tion", "ness", "ful"))]
    rows = [(i, sentence(rng, 80, kinds[i % 2]), "en", "a") for i in range(600)]
    found = text_likelihood.score_texts(documents(spark, rows).withColumn("held_out", F.col("doc_id") % 5 == 0)).toPandas()
    held = found[found.held_out]
    assert held.score.sum() > held.base_score.sum() + 0.1 * held.n_tokens.sum()


def test_license_notices(spark, odd_rows):
    rng = np.random.default_rng(10)
    notices = {20: ("Licensed under the Apache License, Version 2.0.", "apache-2.0"), 21: ("Code released under the MIT license", "mit"),
               22: ("Licensed under CC BY-NC 4.0.", "creative-commons-noncommercial"), 23: ("His licence to drive was taken away.", "unknown")}
    rows = [(i, sentence(rng, 20) + "\n" + t, "en", "a") for i, (t, _) in notices.items()]
    rows += [(30 + i, sentence(rng, 20), "en", "a") for i in range(100)]
    found = license_scan.license_notices(documents(spark, rows + odd_rows)).collect()
    assert {(r.doc_id, r.paragraph, r.text, r.family) for r in found} == {(i, 1, t, f) for i, (t, f) in notices.items()}
    assert license_scan.license_notices(documents(spark, rows).limit(0)).count() == 0


def test_license_notices_without_usual_words(spark):
    rng = np.random.default_rng(13)
    notices = {1: ("Distributed under the GNU GPL v3", "gpl"), 2: ("Released into the public domain", "public-domain"),
               3: ("Todos los derechos reservados", "all-rights-reserved"), 4: ("Use of this source code is governed by a BSD-style", "bsd")}
    rows = [(i, sentence(rng, 20) + "\n" + t, "en", "a") for i, (t, _) in notices.items()]
    ordinary = ["The single was released under the Decca label.", "It was distributed under a new name.", "They were released into the wild."]
    rows += [(10 + i, t, "en", "a") for i, t in enumerate(ordinary)] + [(30 + i, sentence(rng, 20), "en", "a") for i in range(300)]
    found = {r.doc_id: (r.text, r.family) for r in license_scan.license_notices(documents(spark, rows)).collect()}
    assert {i: f for i, f in found.items() if f[1] != "unknown"} == notices
    assert not [i for i in found if i >= 30]
