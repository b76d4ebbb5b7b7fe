"""Packing documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, and there are no more
lengths than a sequence has tokens. So the driver plans on that small histogram, whatever
the corpus size, and Spark then deals the real pieces out by their rank within their length.

The plan follows the linear grouping scheme. Large pieces are sorted and split into
groups of equal number; every length counts as the largest of its group. For these few
sizes a small linear programme finds how often to use each way of filling a sequence. The
real pieces then take their group's places, and small pieces fill what is left, each
going where it leaves the least room.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm.lineage import stored

CAPACITY = 4096
GROUPS = 16
#: Pieces longer than this part of a sequence are large.
LARGE = 4
END_ID = 1
#: Pieces of one length are ranked in salted shares of about this many.
SHARE = 50_000


def cheapest_fillings(fillings: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How often to use each filling (a column of ``fillings``: pieces per size) to cover
    ``demand`` with the fewest sequences: the simplex method, from one size a sequence.
    The first len(demand) columns must be the unit ones."""
    basis = np.arange(len(demand))
    for step in range(10_000):
        square = fillings[:, basis].astype(float)
        gain = np.linalg.solve(square.T, np.ones(len(basis))) @ fillings - 1
        better = np.flatnonzero(gain > 1e-9)
        if not len(better):
            break
        # The steepest column, and later the first one, which can't go round in circles.
        enter = better[np.argmax(gain[better])] if step < 2_000 else better[0]
        now, move = np.linalg.solve(square, demand), np.linalg.solve(square, fillings[:, enter])
        ratio = np.where(move > 1e-9, now / np.where(move > 1e-9, move, 1), np.inf)
        basis[np.argmin(ratio)] = enter
    used = np.zeros(fillings.shape[1])
    used[basis] = np.maximum(np.linalg.solve(fillings[:, basis].astype(float), demand), 0)
    return used


class _Bins:
    """Sequences as runs of equal ones. A run is (first sequence, how many, room left)."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.opened = capacity, 0
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.placed: list[tuple[int, int, int, int, int, int]] = []
        self.ranks: dict[int, int] = defaultdict(int)

    def open(self, count: int) -> tuple[int, int, int]:
        self.opened += count
        return self.opened - count, count, self.capacity

    def keep(self, run: tuple[int, int, int]) -> None:
        first, count, room = run
        if count and room:
            if not self.runs[room]:
                insort(self.rooms, room)
            self.runs[room].append((first, count))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.rooms[at]
        return first, count, room

    def place(self, run: tuple[int, int, int], length: int, each: int) -> tuple[int, int, int]:
        """Put ``each`` pieces of ``length`` into every sequence of the run."""
        first, count, room = run
        self.placed.append((length, self.ranks[length], count * each, first, each, self.capacity - room))
        self.ranks[length] += count * each
        return first, count, room - each * length


def _fill(bins: _Bins, length: int, count: int) -> None:
    """Best fit for ``count`` pieces of one length, many sequences at a time."""
    while count:
        run = bins.tightest(length) or bins.open(-(-count // (bins.capacity // length)))
        first, many, room = run
        each = min(room // length, count)
        whole = min(many, count // each)
        bins.keep((first + whole, many - whole, room))
        bins.keep(bins.place((first, whole, room), length, each))
        count -= whole * each


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> tuple[np.ndarray, int]:
    """(runs, number of sequences) for ``histogram``: pieces by length, from 1 to ``capacity``.

    A run says where consecutive pieces of a length go: length, first rank, how many
    pieces, first sequence, pieces per sequence, offset in the sequence."""
    bins = _Bins(capacity)
    large = [n for n in sorted(histogram) if n > capacity // LARGE]
    left = dict(histogram)
    total = sum(left[n] for n in large)
    if total:
        # Equal-cardinality groups; a length that many pieces share stays in one group.
        ends, running = np.cumsum([left[n] for n in large]), -(-total // groups)
        which = np.minimum((ends - 1) // running, groups - 1)
        members = [[n for n, g in zip(large, which, strict=True) if g == k] for k in np.unique(which)]
        tops, demand = [max(m) for m in members], np.array([sum(left[n] for n in m) for m in members])
        ways = [(k,) for k in range(len(tops))]
        ways += [c for n in range(2, LARGE) for c in combinations_with_replacement(range(len(tops)), n)
                 if sum(tops[k] for k in c) <= capacity]
        fillings = np.array([[w.count(k) for w in ways] for k in range(len(tops))])
        for way, times in sorted(zip(ways, cheapest_fillings(fillings, demand), strict=True), key=lambda x: -len(x[0])):
            runs = [bins.open(int(times + 1e-6))] if times >= 1 else []
            for k in way:
                # The group's real pieces, longest first, take the places made for its largest.
                following = []
                for first, count, room in runs:
                    while count:
                        n = next((n for n in reversed(members[k]) if left[n]), None)
                        if n is None:
                            following.append((first, count, room))
                            break
                        some = min(count, left[n])
                        left[n] -= some
                        following.append(bins.place((first, some, room), n, 1))
                        first, count = first + some, count - some
                runs = following
            for run in runs:
                bins.keep(run)
    for n in sorted(left, reverse=True):
        _fill(bins, n, left[n])
    return np.array(bins.placed, np.int64).reshape(-1, 6), bins.opened


class _WordIds(dict):
    """The ids of words as bytes. The tokenizer never joins what a space separates,
    so a text's ids are those of its words in turn. Nor does it join a letter with signs after it, so a word
    with signs at its end needs encoding only if it is new without them."""

    #: Bytes that the table may take. A full one starts anew: its frequent words soon come back.
    MOST = 128_000_000
    #: What an entry takes beside the characters and ids themselves.
    ENTRY = 200
    SIGNS = "!#$%&*+,-./:;<=>?@\\^_`|~()[]{}\""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.size = 0
        self.encode = Tokenizer.from_file(path).encode

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.SIGNS)
        if len(stem) < len(word) and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        more = self.ENTRY + len(word) + len(ids)
        if self.size + more > self.MOST:
            self.clear()
            self.size = 0
        self.size += more
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> _WordIds:
    """One table for all tasks of a worker process."""
    return _WordIds(path)


def _cut(path: str, capacity: int):
    end, step = np.array([END_ID], "<u4").tobytes(), capacity * 4

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], map(_word_ids(path).of, batch["text"].fillna("")), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``): its ids and an end id, cut only
    where they exceed ``capacity``. ``tokenizer`` is the path of a tokenizer file whose
    ids never cross white space, nor the border between a letter or digit and signs that end a word."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        _cut(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")


def _deal(runs: np.ndarray):
    """Find each piece's run by its length and rank. ``runs`` has at most a few rows per length."""
    order = np.lexsort((runs[:, 1], runs[:, 0]))
    length, rank, _, first, each, offset = runs[order].T
    keys = length.astype(np.float64) * 2.0**40 + rank

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            n = rows["length"].to_numpy()
            at = np.searchsorted(keys, n * 2.0**40 + rows["rank"].to_numpy(), side="right") - 1
            beyond = rows["rank"].to_numpy() - rank[at]
            yield rows.drop(columns="rank").assign(
                sequence_id=first[at] + beyond // each[at], offset=offset[at] + beyond % each[at] * n)
    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """One row per piece of every document with its place: ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is
    one piece that holds the end id alone. Repeated rows and rows without a doc_id are
    packed like any others. An empty table gives no rows."""
    pieces = stored(cut_documents(docs, tokenizer, capacity))
    total = pieces.count()
    salt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, total // SHARE)))
    salted = pieces.withColumn("salt", salt)
    shares = stored(salted.groupBy("length", "salt").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = plan_packing(histogram, capacity, groups)
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = shares.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "salt"])
              .withColumn("rank", F.col("rank") + F.col("base")).drop("base", "salt"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInPandas(
        _deal(runs), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
