"""Removing passages that occurred earlier in the corpus, whatever texts they stand in.

A passage of ``WINDOW`` words or more that repeats holds at least one whole block of half that
length, wherever the blocks begin. So only non-overlapping blocks are indexed, and every run of
as many words, starting at any word, is looked up in that index. A hit is then extended: each window around it is
compared with all others like it, and the later ones join into maximal repeats, which are cut out.

Texts are dealt to chunks of bounded size, which send sorted arrays of hashes to ranges of the hash
space and get back what they need. So no row is made per word, and a passage that a third
of all texts share arrives once per chunk.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.words import mix, split_words

WINDOW = 20
#: Characters of text per chunk, and per range of hashes.
CHUNK, RANGE = 8_000_000, 64_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words from every word on; the last ones run past the end."""
    found, width = hashes, 1
    whole, covered = None, 0
    while True:
        if length & width:
            ahead = np.zeros_like(found)
            ahead[: len(found) - covered or None] = found[covered:]
            whole, covered = ahead if whole is None else mix(whole * _STEP + ahead), covered + width
        if covered == length:
            return whole
        ahead = np.zeros_like(found)
        ahead[:-width] = found[width:]
        found, width = mix(found * _STEP + ahead), width * 2


class _Chunk:
    """The words of some texts, in the order in which passages count as earlier."""

    def __init__(self, rows: pd.DataFrame, window: int) -> None:
        # Texts that share a doc_id count in the order of their words.
        self.rows = rows.sort_values(["place", "text"] if rows["place"].duplicated().any() else "place", kind="stable")
        found = split_words(list(self.rows["text"]), fold=False)
        self.bounds, self.text, self.block = found.bounds, found.text, window // 2
        place = np.arange(len(found.hashes)) - found.bounds[:-1][found.text]
        left = np.diff(found.bounds)[found.text] - place
        enough = np.diff(found.bounds)[found.text] >= window
        self.anchored = enough & (left >= self.block)
        self.aligned = self.anchored & (place % self.block == 0)
        self.windows = left >= window
        self.short = _runs(found.hashes, self.block) if len(place) else found.hashes

    def long(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the windows from ``starts`` on: of their two halves."""
        return mix(self.short[starts] * _STEP + mix(self.short[starts + self.block]))


def _dealt(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _send(ranges: int, window: int):
    """Per range: the chunk's different runs and its blocks, each as the low halves of their hashes, sorted."""
    def low(hashes: np.ndarray, most: int) -> list[bytes]:
        key = np.sort((_dealt(hashes, ranges).astype(np.uint64) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF)))
        key = key[np.r_[np.ones(min(most, len(key)), bool), key[most:] != key[:-most]]]
        cuts = np.searchsorted(key, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
        return [key[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        chunk = _Chunk(rows, window)
        # A run that the chunk itself repeats is sent twice.
        found = pd.DataFrame({"range": np.arange(ranges), "chunk": rows["chunk"].iloc[0], "runs": low(chunk.short[chunk.anchored], 2),
                              "blocks": low(chunk.short[chunk.aligned], 1)})
        return found[found["runs"].str.len() > 0]
    return run


def _look_up(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, those of its runs in this range that are blocks somewhere and occur more than once."""
    blocks = np.unique(np.frombuffer(b"".join(rows["blocks"]), "<u4"))
    runs = np.sort(np.frombuffer(b"".join(rows["runs"]), "<u4"))
    twice = runs[1:][runs[1:] == runs[:-1]]
    hits = np.intersect1d(blocks, twice)
    own = (np.unique(np.frombuffer(r, "<u4")) for r in rows["runs"])
    found = rows[["chunk", "range"]].assign(hits=[np.intersect1d(r, hits, assume_unique=True).tobytes() for r in own])
    return found[found["hits"].str.len() > 0]


def _extend(ranges: int, window: int):
    """The windows around the chunk's hits, in the order of the corpus. Those that the chunk itself
    has earlier are repeats already; the others go to the range of their hash."""
    def run(rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        if not len(hits) or not len(rows):
            return pd.DataFrame({"range": [], "chunk": [], "hashes": [], "starts": [], "places": [], "repeats": []})
        chunk, block = _Chunk(rows, window), window // 2
        known = np.sort(np.concatenate([np.frombuffer(h, "<u4").astype(np.uint64) | np.uint64(r << 32)
                                        for r, h in zip(hits["range"], hits["hits"], strict=True)]))
        key = (_dealt(chunk.short, ranges).astype(np.uint64) << np.uint64(32)) | (chunk.short & np.uint64(0xFFFFFFFF))
        hit = chunk.anchored & (known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key)
        upto = np.r_[0, np.cumsum(hit)]
        starts = np.flatnonzero(chunk.windows)
        starts = starts[upto[starts + window - block + 1] > upto[starts]]
        hashes = chunk.long(starts)
        first = np.zeros(len(starts), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        own, starts, hashes = starts[~first], starts[first], hashes[first]
        places, dealt = chunk.rows["place"].to_numpy()[chunk.text[starts]], _dealt(hashes, ranges)
        order = np.argsort(dealt, kind="stable")
        cuts = np.searchsorted(dealt[order], np.arange(ranges + 1))
        parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        name = rows["chunk"].iloc[0]
        found = pd.DataFrame({
            "range": np.arange(ranges), "chunk": name, "hashes": [hashes[p].tobytes() for p in parts],
            "starts": [starts[p].astype("<u4").tobytes() for p in parts], "places": [places[p].tobytes() for p in parts], "repeats": None})
        breaks = np.flatnonzero(np.diff(own, prepend=-2) != 1)
        spans = np.stack([own[breaks], own[np.r_[breaks[1:], len(own)] - 1]], axis=1) if len(own) else np.zeros((0, 2))
        local = pd.DataFrame({"range": [-1 - name], "chunk": [name], "hashes": [b""], "starts": [b""], "places": [b""],
                              "repeats": [spans.astype("<u4").tobytes()]})
        return pd.concat([found[found["hashes"].str.len() > 0], local[[len(own) > 0]]], ignore_index=True)
    return run


def _later(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the windows in this range, those that are not the first of their kind, per chunk."""
    rows = rows.sort_values("chunk")
    sizes = rows["hashes"].str.len().to_numpy() // 8
    hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
    places = np.frombuffer(b"".join(rows["places"]), np.int64)
    order = np.lexsort((places, hashes))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    starts = np.frombuffer(b"".join(rows["starts"]), "<u4")
    ends = np.cumsum(sizes)
    found = [starts[a:b][again[a:b]].tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
    found = rows[["chunk", "repeats"]].assign(starts=found)
    return found[(found["starts"].str.len() > 0) | found["repeats"].notna()]


def _cut(window: int):
    def run(rows: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"doc_id": [], "n_words": [], "n_removed": [], "text": []})
        chunk = _Chunk(rows, window)
        size = len(chunk.text)
        change = np.zeros(size + window + 1, np.int64)
        for starts in repeats["starts"]:
            starts = np.frombuffer(starts, "<u4").astype(np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
        for spans in repeats["repeats"].dropna():
            first, last = np.frombuffer(spans, "<u4").astype(np.int64).reshape(-1, 2).T
            np.add.at(change, first, 1)
            np.add.at(change, last + window, -1)
        kept = np.cumsum(change)[:size] == 0
        before = np.r_[0, np.cumsum(~kept)]
        n_removed = np.diff(before[chunk.bounds])
        texts = []
        for text, removed, a, b in zip(chunk.rows["text"], n_removed, chunk.bounds[:-1], chunk.bounds[1:], strict=True):
            words = (text or "").encode("utf-8", "replace").split()
            texts.append(b" ".join(compress(words, kept[a:b]) if removed else words).decode("utf-8"))
        ids = chunk.rows["doc_id"]
        return pd.DataFrame({"doc_id": ids, "n_words": np.diff(chunk.bounds), "n_removed": n_removed, "text": texts})
    return run


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of passages that occurred earlier: ``doc_id``, ``n_words`` before,
    ``n_removed`` and the ``text`` left, its words joined by single spaces.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are what ASCII white space separates,
    unchanged. A word goes if any ``window`` (an even number) of consecutive words around it also starts at an earlier
    place: in a document with a smaller doc_id, or further up in its own. Passages are judged on the whole
    input. Rows without a doc_id come last. Rows that share one count in an order of their own that
    depends only on their texts, so of repeated rows one is kept. A null text has no words."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    chunks, ranges = size // CHUNK + 1, size // RANGE + 1
    texts = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))).withColumn(
        "place", F.coalesce("doc_id", F.lit(2**63 - 1))).repartition("chunk")
    sent = texts.groupBy("chunk").applyInPandas(_send(ranges, window), "range long, chunk long, runs binary, blocks binary")
    hits = sent.groupBy("range").applyInPandas(_look_up, "chunk long, range long, hits binary")
    around = texts.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInPandas(
        _extend(ranges, window), "range long, chunk long, hashes binary, starts binary, places binary, repeats binary")
    repeats = around.groupBy("range").applyInPandas(_later, "chunk long, repeats binary, starts binary")
    return texts.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInPandas(
        _cut(window), "doc_id long, n_words long, n_removed long, text string")
