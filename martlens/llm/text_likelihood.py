"""How likely texts are under a language model learnt from the corpus itself.

The model is a hashed maximum-entropy model with a class-factored softmax: first the next word's class
is predicted, then the word within its class.

The class gets weights from what precedes it: the last word, the last two, the one before the last (a
skip), and how the last two end. They lie in one hashed table and are trained by distributed gradient
updates: each pass over the training texts sums, per task, how often features meet classes and
how often the model expects them to; Spark adds the tasks' tables up. Classes go by how words end, so a
word never seen before has one too.

Within its class a word is predicted by a second softmax: its odds start from its smoothed share, and every pair of
neighbouring words that occurs in the training texts is a feature with a weight of its own. These features grow with
the corpus. Each takes part in the softmax of one word before and one class, so the task that holds
all pairs of these trains their weights, with ``DISCOUNT`` as the penalty on weights, until they no longer change.

Neither words nor pairs are ever gathered in one place: texts are packed into blocks, keys dealt to
ranges of their hashes, and blocks and ranges exchange compressed arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import stored
from martlens.llm.words import mix, pieces, split_words

CLASSES = 32
ROWS = 1 << 15
TEMPLATES = 4
#: Gradient passes over the training texts after the one that counts.
PASSES = 1
SMOOTHING = 0.1
#: The penalty on a pair's weight: by how much its expected number stays below the observed one.
DISCOUNT = 0.75
#: Characters of text that a block holds; one longer text is a block of its own.
BLOCK = 12_000_000
#: Blocks whose keys would fill a range, and the slices in which a range is sent and counted.
BLOCKS_PER_RANGE = 8
SLICES = 16
CHUNKS = 16
#: Texts are stored once and sent twice, which is worth a closer look for repeats.
TEXT_CODEC = pa.Codec("zstd", compression_level=5)
_END, _BEGIN = np.uint64(0xE7D), np.uint64(0xBE6)
_LOWER_HALF = np.uint64((1 << 32) - 1)


@dataclass
class Tokens:
    """Word hashes with an end token after each text, their classes, features and texts.

    A word's last five bits are its class. A pair's upper half stands for the word before and the
    class, its lower half for the word."""

    words: np.ndarray
    classes: np.ndarray
    features: np.ndarray
    pairs: np.ndarray
    text: np.ndarray


def read_tokens(texts: list[str | None]) -> Tokens:
    found = split_words(texts)
    ends = found.bounds[1:]
    endings = mix(found.stretch(np.maximum(found.start, found.end - 3), found.end))
    words = np.insert(found.hashes, ends, _END)
    endings = np.insert(endings, ends, _END)
    text = np.insert(found.text, ends, np.arange(len(texts)))
    classes = (1 + endings % np.uint64(CLASSES - 1)).astype(np.int64)
    classes[words == _END] = 0
    words = words & ~np.uint64(CLASSES - 1) | classes.astype(np.uint64)
    firsts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])

    def before(values: np.ndarray, steps: int) -> np.ndarray:
        earlier = np.full_like(values, _BEGIN)
        earlier[steps:] = values[:-steps]
        for step in range(steps):
            at = firsts + step
            earlier[at[at < len(values)]] = _BEGIN
        return earlier
    one, two = before(words, 1), before(words, 2)
    tail_one, tail_two = before(endings, 1), before(endings, 2)
    salts = np.arange(1, TEMPLATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed = [one + salts[0], mix(one) + two + salts[1], two + salts[2], mix(tail_one) + tail_two + salts[3]]
    rows = mix(mix(one) + classes.astype(np.uint64) + salts[0])
    pairs = rows & ~_LOWER_HALF | mix(words) & _LOWER_HALF
    return Tokens(words, classes, np.stack([(mix(h) % np.uint64(ROWS)).astype(np.int32) for h in hashed], axis=1), pairs, text)


@dataclass
class ClassModel:
    """Log-odds of classes: everywhere, and per feature row."""

    bias: np.ndarray
    weights: np.ndarray

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Unnormalised odds, classes by tokens."""
        logs = np.repeat(self.bias[:, None], len(features), axis=1)
        for column in features.T:
            logs += np.take(self.weights, column, axis=1)
        return np.exp(logs, out=logs)

    def log_chance(self, tokens: Tokens) -> np.ndarray:
        """Natural log of the probability of each token's class."""
        odds = self.odds(tokens.features)
        return np.log(odds[tokens.classes, np.arange(len(tokens.classes))]) - np.log(odds.sum(axis=0))


def met(tokens: Tokens) -> np.ndarray:
    """How often classes meet features."""
    slots = tokens.classes[:, None] * ROWS + tokens.features
    return np.bincount(slots.reshape(-1), minlength=ROWS * CLASSES).reshape(CLASSES, ROWS)


def expected(tokens: Tokens, model: ClassModel) -> np.ndarray:
    """How often the model expects classes to meet features."""
    odds = model.odds(tokens.features)
    odds /= odds.sum(axis=0)
    return np.stack([sum(np.bincount(column, row, ROWS) for column in tokens.features.T) for row in odds])


def first_model(counts: np.ndarray) -> ClassModel:
    """The update from an empty model: each feature alone would give its own shares of classes."""
    shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + CLASSES)
    lift = (counts + 10 * shares) / (counts.sum(axis=0) + 10) / shares
    return ClassModel(np.log(shares[:, 0]).astype(np.float32), (np.log(lift) / 2).astype(np.float32))


def next_model(model: ClassModel, counts: np.ndarray, guess: np.ndarray) -> ClassModel:
    """Move each weight along its gradient, scaled by how often its feature occurs."""
    step = np.log((counts + 20) / (guess + 20)) / 2
    return ClassModel(model.bias, model.weights + step.astype(np.float32))


def _pack(table: np.ndarray, kind: str) -> pd.DataFrame:
    """A table as rows of equal parts, which Spark can add up in parallel."""
    parts = np.split(table.astype(kind).reshape(-1), CHUNKS)
    return pd.DataFrame({"part": np.arange(CHUNKS), "data": [squeeze(p) for p in parts]})


def _added(rows: DataFrame) -> np.ndarray:
    """The sum of packed tables. What reaches the driver has one table's size."""
    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(ROWS * CLASSES // CHUNKS)
        for data in parts["data"]:
            total += expand(data, "<f4")
        return pd.DataFrame({"part": [key[0]], "data": [total.tobytes()]})

    table = np.zeros((CHUNKS, ROWS * CLASSES // CHUNKS))
    for row in rows.groupBy("part").applyInPandas(add, "part int, data binary").collect():
        table[row["part"]] = np.frombuffer(row["data"])
    return table.reshape(CLASSES, ROWS)


def squeeze(values: np.ndarray) -> bytes:
    """``values`` compressed byte by byte: first the lowest bytes of all, then the next ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def expand(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts packed into one compressed row per block."""
    def row(rows: pd.DataFrame) -> pd.DataFrame:
        raw = [t.encode("utf-8", "replace") for t in rows["text"]]
        text = b"".join(raw)
        flags = rows["held_out"].to_numpy(np.uint8) + 2 * rows["nameless"].to_numpy(np.uint8)
        return pd.DataFrame({"ids": [squeeze(rows["doc_id"].to_numpy("<i8"))], "flags": [flags.tobytes()],
                             "sizes": [np.array([len(r) for r in raw], "<i8").tobytes()], "texts": [TEXT_CODEC.compress(text, asbytes=True)]})
    waiting, size = [], 0
    for rows in batches:
        for one in pieces(rows["text"]):
            part = rows.iloc[one]
            more = int(part["text"].str.len().sum())
            if waiting and size + more > BLOCK:
                yield row(pd.concat(waiting))
                waiting, size = [], 0
            waiting.append(part)
            size += more
    if waiting:
        yield row(pd.concat(waiting))


def _unpacked(block: pd.Series) -> pd.DataFrame:
    """The ``doc_id``, ``held_out`` and ``text`` of a block's texts."""
    flags, sizes = np.frombuffer(block["flags"], np.uint8), np.frombuffer(block["sizes"], "<i8")
    text, ends = pa.decompress(block["texts"], int(sizes.sum()), "zstd", asbytes=True), np.cumsum(sizes)
    return pd.DataFrame({"doc_id": pd.array(expand(block["ids"], "<i8"), "Int64").copy(), "held_out": flags % 2 == 1,
                         "text": [text[e - n:e].decode() for e, n in zip(ends, sizes, strict=True)]}).assign(
        doc_id=lambda d: d["doc_id"].mask(flags > 1))


def _summed(table: Callable[[Tokens], np.ndarray]):
    """The sum of ``table`` over the training texts of a task's blocks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((CLASSES, ROWS))
        for blocks in batches:
            for _, block in blocks.iterrows():
                rows = _unpacked(block)
                texts = rows["text"][~rows["held_out"]]
                for one in pieces(texts):
                    total += table(read_tokens(list(texts.iloc[one])))
        yield _pack(total, "<f4")
    return run


def _by_range(keys: np.ndarray, ranges: int, **values: np.ndarray) -> pd.DataFrame:
    """Sorted ``keys`` and the ``values`` that go with them as a row per range, each slice of it compressed on its own.
    Keys with the same upper half share a slice."""
    parts = ranges * SLICES
    edges = np.array([(1 << 32) * i // parts << 32 for i in range(1, parts)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int64)
    found = [(i, *([squeeze(v[a:b]) for a, b in pairwise(own)] for v in (keys, *values.values())))
             for i in range(ranges) if (own := cuts[i * SLICES:(i + 1) * SLICES + 1])[-1] > own[0]]
    return pd.DataFrame(found, columns=["part", "keys", *values])


def _slices(rows: pd.DataFrame, **values: str) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]]:
    """A range's distinct keys slice by slice, where among them each row's keys lie, the rows' ``values`` and where rows end.
    Only one slice is expanded at a time."""
    for i in range(SLICES):
        keys = [expand(k[i], "<u8") for k in rows["keys"]]
        every, place = np.unique(np.concatenate(keys), return_inverse=True)
        yield every, place, [np.concatenate([expand(v[i], kind) for v in rows[name]]) for name, kind in values.items()], np.cumsum([len(k) for k in keys])[:-1]


def _count_words(ranges: int):
    """Each block's distinct words with their numbers in training texts, split by range."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for _, block in blocks.iterrows():
                rows = _unpacked(block)
                read = []
                for one in pieces(rows["text"]):
                    tokens = read_tokens(list(rows["text"].iloc[one]))
                    read.append((tokens.words, ~rows["held_out"].iloc[one].to_numpy()[tokens.text]))
                words, own = (np.concatenate(x) for x in zip(*read, strict=True))
                keys, place = np.unique(words, return_inverse=True)
                yield _by_range(keys, ranges, counts=np.bincount(place[own], minlength=len(keys)).astype("<u4")).assign(block=block["block"])
    return run


def _add_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The words of a range counted over all blocks: per block in the order of its words, and per class (``block`` null)."""
    answers: list[list[bytes]] = [[] for _ in range(len(rows))]
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for every, place, (counts,), ends in _slices(rows, counts="<u4"):
        total = np.bincount(place, counts, len(every)).astype("<i8")
        classes = (every % np.uint64(CLASSES)).astype(np.int64)
        tokens += np.bincount(classes, total, CLASSES).astype(np.int64)
        distinct += np.bincount(classes[total > 0], minlength=CLASSES)
        for answer, own in zip(answers, np.split(total[place], ends), strict=True):
            answer.append(squeeze(own))
    found = pd.DataFrame({"block": rows["block"].astype("Int64").to_numpy(), "answer": answers})
    sums = pd.DataFrame({"block": pd.array([None], "Int64"), "answer": [None], "tokens": [tokens], "distinct": [distinct]})
    return pd.concat([found.assign(tokens=None, distinct=None), sums], ignore_index=True).assign(part=key[0])


def _answers(rows: pd.DataFrame, kind: str) -> np.ndarray:
    """What the ranges say of a block's keys, in the order of the keys."""
    return np.concatenate([expand(a, kind) for answer in rows.sort_values("part")["answer"] for a in answer])


def _count_pairs(ranges: int):
    """A block's distinct pairs split by range: their numbers in training texts, and the class and the number of their last word."""
    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = _unpacked(blocks.iloc[0])
        read = []
        for one in pieces(rows["text"]):
            tokens = read_tokens(list(rows["text"].iloc[one]))
            read.append((tokens.words, tokens.pairs, ~rows["held_out"].iloc[one].to_numpy()[tokens.text]))
        words, pairs, own = (np.concatenate(x) for x in zip(*read, strict=True))
        keys, first, place = np.unique(pairs, return_index=True, return_inverse=True)
        last = words[first]
        seen = _answers(answers, "<i8")[np.searchsorted(np.unique(words), last)]
        return _by_range(keys, ranges, counts=np.bincount(place[own], minlength=len(keys)).astype("<u4"),
                         words=(seen * CLASSES + (last % np.uint64(CLASSES)).astype(np.int64)).astype("<i8")).assign(block=blocks["block"].iloc[0])
    return run


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Which of the sorted ``keys`` are the first with their upper half."""
    upper = keys >> np.uint64(32)
    return np.concatenate([[True], upper[1:] != upper[:-1]])[:len(keys)]


def within_class(row: np.ndarray, count: np.ndarray, share: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The softmax of words within their class after the word before, with its pair weights trained to their optimum.

    A ``row`` is a word before and a class; ``count`` says how often a pair occurs, ``share`` is its word's share of the class,
    and ``least`` that of words never seen. A word's odds are its share times the exponential of its pair's weight.
    At the optimum a pair with a weight is expected ``DISCOUNT`` times less than it occurs, and any other
    pair in proportion to its share. Newton's steps find that proportion for each row."""
    tokens, wanted = np.bincount(row, count), np.maximum(count - DISCOUNT, 0)
    weighted = count > 0
    while True:
        rest = np.maximum(1 - np.bincount(row, share * weighted), least[_first_of(row)])
        plain = ((tokens - np.bincount(row, wanted * weighted)) / rest)[row] * share
        now = wanted > plain * (1 + 1e-9)
        if not (now & ~weighted).any() and not (weighted & ~now).any():
            return np.where(tokens[row] > 0, np.where(weighted, wanted, plain) / np.maximum(tokens[row], 1), share)
        weighted = now


def _first_of(row: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(row, prepend=-1))


def _train_pairs(tokens_per_class: np.ndarray, distinct_per_class: np.ndarray):
    """The pair weights of a range trained on all blocks' counts. Per block: the chance of each of its pairs' last words."""
    room = tokens_per_class + SMOOTHING * (distinct_per_class + 1)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        answers: list[list[bytes]] = [[] for _ in range(len(rows))]
        for every, place, (counts, words), ends in _slices(rows, counts="<u4", words="<i8"):
            last = np.empty(len(every), np.int64)
            last[place] = words
            space = room[last % CLASSES]
            chance = within_class(np.cumsum(_firsts(every)) - 1, np.bincount(place, counts, len(every)),
                                  (last // CLASSES + SMOOTHING) / space, SMOOTHING / space).astype("<f4")
            for answer, own in zip(answers, np.split(chance[place], ends), strict=True):
                answer.append(squeeze(own))
        return pd.DataFrame({"block": rows["block"].to_numpy(), "part": key[0], "answer": answers})
    return run


def _score_block(model: ClassModel, tokens_per_class: np.ndarray, distinct_per_class: np.ndarray):
    all_tokens, all_words = int(tokens_per_class.sum()), int(distinct_per_class.sum())

    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        docs = _unpacked(blocks.iloc[0])
        parts = [(one, read_tokens(list(docs["text"].iloc[one]))) for one in pieces(docs["text"])]
        of_words = answers["kind"] == "word"
        found, at = [], 0
        place = lambda keys: np.unique(np.concatenate(keys), return_inverse=True)[1]
        counts = _answers(answers[of_words], "<i8")[place([t.words for _, t in parts])]
        chances = _answers(answers[~of_words], "<f4")[place([t.pairs for _, t in parts])]
        for one, tokens in parts:
            own, n = slice(at, at + len(tokens.words)), one.stop - one.start
            at, seen = own.stop, counts[own]
            base = np.log10((seen + SMOOTHING) / (all_tokens + SMOOTHING * (all_words + 1)))
            chance = np.log10(chances[own].astype(float)) + model.log_chance(tokens) / np.log(10)
            found.append(pd.DataFrame({
                "doc_id": docs["doc_id"].iloc[one], "held_out": docs["held_out"].iloc[one],
                "n_tokens": np.bincount(tokens.text, minlength=n), "n_known": np.bincount(tokens.text, seen > 0, n).astype(np.int64),
                "train_tokens": all_tokens, "base_score": np.bincount(tokens.text, base, n), "score": np.bincount(tokens.text, chance, n)}))
        return pd.concat(found, ignore_index=True)
    return run


def score_texts(docs: DataFrame, passes: int = PASSES) -> DataFrame:
    """Log10 probability of every text under a model learnt from those not held out.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``held_out``; other columns are ignored. One row per
    input row: ``n_tokens`` (words and an end), ``n_known`` of them seen in training, ``train_tokens``,
    ``base_score`` (each word by its smoothed share of all training tokens) and ``score`` (the
    model). A null text is empty: its end token alone. A null ``held_out`` counts as true. Without
    training texts every word has the same share."""
    named = F.col("doc_id").cast("long")
    docs = docs.select(F.coalesce(named, F.lit(0)).alias("doc_id"), named.isNull().alias("nameless"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("held_out", F.lit(True)).alias("held_out"))
    blocks = stored(docs.mapInPandas(_packed, "ids binary, flags binary, sizes binary, texts binary")
                    .withColumn("block", F.monotonically_increasing_id()))
    # Compressed blocks look small, so their number sets that of the tasks: each takes a while.
    tasks = max(1, blocks.count())
    ranges = 1 + tasks // BLOCKS_PER_RANGE
    # Keys go straight to their ranges: stored on the way, they would take more room than the texts.
    words = stored(blocks.mapInPandas(_count_words(ranges), "block long, part int, keys array<binary>, counts array<binary>").groupBy("part").applyInPandas(
        _add_words, "block long, part int, answer array<binary>, tokens array<long>, distinct array<long>"))
    sums = lambda name: F.array(*(F.coalesce(F.sum(F.col(name)[i]), F.lit(0)) for i in range(CLASSES)))
    tokens, distinct = (np.array(x) for x in words.agg(sums("tokens"), sums("distinct")).first())
    words = words.filter("block is not null").select(F.col("block").alias("to"), F.lit("word").alias("kind"), "part", "answer")

    def with_answers(answers: DataFrame):
        return blocks.repartition(tasks, "block").groupBy("block").cogroup(answers.repartition(tasks, "to").groupBy("to"))
    pairs = stored(with_answers(words).applyInPandas(_count_pairs(ranges), "block long, part int, keys array<binary>, counts array<binary>, words array<binary>")
                   .groupBy("part").applyInPandas(_train_pairs(tokens, distinct), "block long, part int, answer array<binary>"))
    summed = lambda table: _added(blocks.mapInPandas(_summed(table), "part int, data binary"))
    counts = summed(met)
    model = first_model(counts)
    for _ in range(passes):
        model = next_model(model, counts, summed(partial(expected, model=model)))
    return with_answers(words.unionByName(pairs.select(F.col("block").alias("to"), F.lit("pair").alias("kind"), "part", "answer"))).applyInPandas(
        _score_block(model, tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
