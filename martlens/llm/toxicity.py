"""Toxicity of documents, and the sentences that cause it, learnt from document labels.

Only whole documents are labelled, so a document is treated as a bag of sentences: it is
toxic if any sentence is (noisy-or). A sentence's log-odds are the summed weights of its
words and word beginnings, hashed into one table. Training moves the weights so that the
noisy-or of the sentences meets the labels; the sentence scores then show where the
trouble is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import stored
from martlens.llm.words import PUNCTUATION, Words, pieces, split_words

BUCKETS = 1 << 18
#: Documents to learn from, at most; taken in the order of a hash of their doc_id.
LABELLED = 8_000
#: Lengths in bytes of the word beginnings that count besides the word, as endings vary.
STEMS = (4, 5, 6, 7)
_ENDS = np.zeros(256, np.int64)
_ENDS[list(b".!?\n")] = 1

SCORED = "score double, sentences array<struct<start: int, length: int, score: double>>"


@dataclass
class Sentences:
    """Hashed features of the sentences of some texts, in order."""

    features: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def read_sentences(texts: list[str | None]) -> tuple[Words, Sentences]:
    """Sentences end at ``.``, ``!``, ``?`` and line breaks; those without words don't count."""
    words = split_words(texts, PUNCTUATION)
    stems = [words.stretch(words.start, np.minimum(words.start + n, words.end)) + np.uint64(n) for n in STEMS]
    features = (np.stack([words.hashes, *stems], axis=1) & np.uint64(BUCKETS - 1)).astype(np.int32)
    number = np.cumsum(_ENDS[words.data])[words.start] if len(words.start) else np.zeros(0, np.int64)
    first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]][: len(number)])
    sentence = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(number)]))
    last = np.r_[first[1:], len(number)] - 1
    return words, Sentences(features, sentence, words.text[first], words.start[first], words.end[last])


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass
class ToxicityModel:
    """Feature weights and the log-odds of a sentence without known features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, s: Sentences) -> np.ndarray:
        return self.bias + np.bincount(s.sentence, self.weights[s.features].sum(axis=1), len(s.text))

    def score(self, texts: list[str | None], least: float = 0.5) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Each text's score, and (start, length, score) of its sentences from ``least`` up."""
        words, s = read_sentences(texts)
        odds = self.log_odds(s)
        scores = -np.expm1(-np.bincount(s.text, _softplus(odds), len(texts)))
        found: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        for i in np.flatnonzero(odds >= np.log(least / (1 - least))):
            at = words.offsets[s.text[i]]
            raw = texts[s.text[i]].encode("utf-8", "replace")
            start, end = int(s.start[i] - at), int(s.end[i] - at)
            found[s.text[i]].append((len(raw[:start].decode("utf-8", "ignore")),
                                     len(raw[start:end].decode("utf-8", "ignore")), float(1 / (1 + np.exp(-odds[i])))))
        return scores, found


def train(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, epochs: int = 16, batch: int = 128,
          rate: float = 1.0, sparse: float = 3e-4, seen_in: int = 5) -> ToxicityModel:
    """Fit the noisy-or to labelled bags of sentences (features, sentence numbers) by AdaGrad.

    Features in fewer than ``seen_in`` documents keep no weight, and ``sparse`` pulls the others
    to 0, so that chance companions of a toxic word don't count."""
    common = np.zeros(BUCKETS, np.int64)
    for features, _ in bags:
        common[np.unique(features)] += 1
    common = common >= seen_in
    weights, seen, bias, bias_seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), -5.0, 1.0
    order = np.random.default_rng(0)
    for _ in range(epochs if len(bags) else 0):
        shuffled = order.permutation(len(bags))
        for at in range(0, len(bags), batch):
            some = [i for i in shuffled[at : at + batch] if len(bags[i][1])]
            if not some:
                continue
            counts = [int(bags[i][1][-1]) + 1 for i in some]
            shift = np.cumsum([0, *counts[:-1]])
            features = np.concatenate([bags[i][0] for i in some])
            sentence = np.concatenate([bags[i][1] + k for i, k in zip(some, shift, strict=True)])
            document = np.repeat(np.arange(len(some)), counts)
            odds = bias + np.bincount(sentence, weights[features].sum(axis=1), len(document))
            clear = np.maximum(np.bincount(document, _softplus(odds), len(some)), 1e-9)
            pull = np.where(toxic[some] == 1, -1 / np.expm1(np.minimum(clear, 50)), 1.0)
            slope = pull[document] / (1 + np.exp(np.minimum(-odds, 50)))
            gradient = np.bincount(features.reshape(-1), np.repeat(slope[sentence], features.shape[1]), BUCKETS)
            own = np.flatnonzero((gradient != 0) & common)
            step = gradient[own] / len(some)
            seen[own] += step**2
            moved = weights[own] - rate * step / np.sqrt(seen[own])
            weights[own] = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparse / np.sqrt(seen[own]), 0)
            total = slope.sum() / len(some)
            bias_seen += total**2
            bias -= 0.1 * total / np.sqrt(bias_seen)
    return ToxicityModel(weights.astype(np.float32), bias)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for one in pieces(rows["text"]):
            texts = list(rows["text"].iloc[one])
            words, s = read_sentences(texts)
            cut = words.bounds
            firsts = np.searchsorted(s.text, np.arange(len(texts)))
            yield pd.DataFrame({
                "toxic": rows["toxic"].iloc[one].to_numpy(),
                "features": [s.features[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)],
                "sentence": [(s.sentence[a:b] - f).astype(np.int32).tobytes()
                             for a, b, f in zip(cut[:-1], cut[1:], firsts, strict=True)],
            })


def hash_of(features: np.ndarray, sentence: np.ndarray) -> int:
    """A number to order documents by, so that training doesn't depend on their arrival."""
    return int(features.sum(dtype=np.int64)) * 1_000_003 + len(sentence)


def _trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    bags, toxic = [], []
    for rows in batches:
        bags += [(np.frombuffer(f, np.int32).reshape(-1, 1 + len(STEMS)), np.frombuffer(s, np.int32))
                 for f, s in zip(rows["features"], rows["sentence"], strict=True)]
        toxic += list(rows["toxic"])
    order = np.argsort([hash_of(f, s) for f, s in bags], kind="stable").astype(int)
    model = train([bags[i] for i in order], np.array(toxic, int)[order])
    yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``most`` labelled documents are used. Rows with a null label or doc_id are
    left out; of several labels for a doc_id the highest counts, of several texts the first in order."""
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # One text per doc_id, so that repeated rows don't exceed the bound.
    rows = docs.select("doc_id", "text").join(known, "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("toxic").cast("int").alias("toxic"))
    bags = stored(rows.mapInPandas(_bags, "toxic int, features binary, sentence binary"))
    # Bounded: one task trains on the labelled documents asked for, and only the weights come back.
    fitted = bags.coalesce(1).mapInPandas(_trained, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"]) if fitted else train([], np.zeros(0))


def toxicity_scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from text to ``score`` (0 to 1) and the offending ``sentences``,
    each with its place in characters. Null and empty texts score 0."""
    @F.pandas_udf(SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.score(list(texts.iloc[p])) for p in pieces(texts)]
            yield pd.DataFrame({
                "score": np.concatenate([p[0] for p in parts]) if parts else np.zeros(0),
                "sentences": [[dict(zip(("start", "length", "score"), x, strict=True)) for x in s] for p in parts for s in p[1]],
            })
    return score
