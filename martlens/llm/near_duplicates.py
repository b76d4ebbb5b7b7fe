"""Near-duplicate classes from weighted signatures made by throwing darts.

A document is the weighted set of its five-word runs; a run that occurs n times
weighs 1 + ln(n). Hashed darts fall on a run's region (its weight high, time wide)
in an order that is the same for every document. Each dart belongs to one of
``COORDINATES`` coordinates, and a document keeps the earliest dart per
coordinate. Two documents keep the same dart with a probability that is their
weighted Jaccard similarity. Only about ``COORDINATES * ln(COORDINATES)`` darts are
looked at however long the text is, since longer texts stop at an earlier time.

Documents that agree on a whole band of coordinates share a bucket. Each bucket
is compared with its leaders: the first document leads, those close to it are
linked to it, and the first of the rest leads next. Tasks do this on their own
rows before the shuffle, so that of a very common group only leaders travel. Linked
documents form classes. Where a bucket then still holds several classes, every two of its
documents that lie in different classes are compared, so no close pair that shares a bucket is lost.

Sketches only estimate the similarity. They decide pairs far from the threshold; for those
near it, the similarity is computed from the word runs. That happens in the task that holds both
texts, which passes over pairs that are connected by then and returns only links that join two
classes: fewer than it has texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import stored
from martlens.llm.words import mix, pieces, split_words

WORDS = 5
COORDINATES = 512
BANDS, BAND_ROWS = 24, 5
#: Texts of a bucket in one block, and bytes of their word runs; two blocks are compared in one place.
CROWD, CROWD_BYTES = 2_048, 16_000_000
#: Word runs looked at together when pairs are decided.
TOGETHER = 1_000_000
_EVEN = np.uint8(0b01010101)


def word_runs(texts: list[str | None], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run hashes, text of each run, a number that stands for each text's words). A text with
    fewer words than a run is one run; one without words has none."""
    found = split_words(texts)
    hashes, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    runs = hashes.copy()
    for step in range(1, words):
        following = np.zeros_like(hashes)
        following[:-step or None] = hashes[step:]
        following[np.arange(len(hashes)) + step >= bounds[1:][found.text]] = 0
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + following)
    place = np.arange(len(hashes)) - bounds[:-1][found.text]
    whole = place < np.maximum(counts - words + 1, 1)[found.text]
    prints = b"".join(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True))
    return runs[whole], found.text[whole], np.frombuffer(prints, np.int64)


def _darts_until(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, until: np.ndarray,
                 coordinates: int) -> np.ndarray:
    earliest = np.full((len(until), coordinates), np.inf)
    cells = np.ceil(weights).astype(np.int64)
    member = np.repeat(np.arange(len(elements)), cells)
    cell = np.arange(len(member)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mix(elements[member] + mix(cell.astype(np.uint64) + np.uint64(1)))
    height, target, time, thrown = (weights[member] - cell) * 4096, owner[member], np.zeros(len(member)), 0
    while len(seed):
        end = until[target]
        width = int(np.clip(np.median(end - time), 1, 64))
        darts = mix(seed[:, None] + np.arange(thrown + 1, thrown + width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        times = -np.log(((darts >> np.uint64(24)).astype(np.float64) + 1) * 2.0**-40)
        times[:, 0] += time
        np.cumsum(times, axis=1, out=times)
        fell = times <= end[:, None]
        hit = fell & ((darts >> np.uint64(12) & np.uint64(4095)).astype(np.float64) < height[:, None])
        slot = (target * coordinates)[:, None] + (darts & np.uint64(coordinates - 1)).view(np.int64)
        np.minimum.at(earliest.reshape(-1), slot[hit], times[hit])
        on, thrown = fell[:, -1], thrown + width
        seed, height, target, time = seed[on], height[on], target[on], times[on, -1]
    return earliest


def throw_darts(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, sets: int,
                coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart's time per set and coordinate, for sets of weighted elements.

    An element of weight w is w unit cells, the last one cut. Darts reach each cell at
    hashed exponential intervals; those above the cut miss. A set is watched until all of
    its coordinates should have been hit; if one has not, it is watched twice as long.
    Sets without elements keep infinity. ``coordinates`` is a power of two."""
    total = np.bincount(owner, weights, sets)
    until = coordinates * (np.log(coordinates) + 3) / np.maximum(total, 1e-12)
    earliest = np.full((sets, coordinates), np.inf)
    todo = np.flatnonzero(total > 0)
    while len(todo):
        place = np.full(sets, -1)
        place[todo] = np.arange(len(todo))
        own = place[owner] >= 0
        earliest[todo] = _darts_until(elements[own], place[owner[own]], weights[own], until[todo], coordinates)
        todo = todo[np.isinf(earliest[todo]).any(axis=1)]
        until[todo] *= 2
    return earliest


def sign(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(numbers of the texts' words, sketches, band hashes, which texts have words)."""
    runs, owner, prints = word_runs(texts)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])][: len(runs)])
    counts = np.diff(np.r_[first, len(runs)])
    times = throw_darts(runs[first], owner[first], 1 + np.log(counts), len(texts))
    darts = mix(times.view(np.uint64))
    bits = np.stack([(darts & np.uint64(1)).astype(np.uint8), ((darts >> np.uint64(1)) & np.uint64(1)).astype(np.uint8)], axis=2)
    sketches = np.packbits(bits.reshape(len(texts), -1), axis=1)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for row in range(BAND_ROWS):
        bands = mix(bands + darts[:, row : BANDS * BAND_ROWS : BAND_ROWS])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    return prints, sketches, bands, np.isfinite(times[:, 0])


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for piece in pieces(batch["text"], 300_000):
            rows = batch.iloc[piece]
            prints, sketches, bands, some = sign(list(rows["text"]))
            found = pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(),
                "text_hash": rows["text_hash"].to_numpy(),
                "text_id": pd.array(prints, "Int64"),
                "sketch": [s.tobytes() for s in sketches],
                "bands": list(bands.view(np.int64)),
            })
            found.loc[~some, ["text_id", "sketch", "bands"]] = None
            yield found


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, row by row: two different darts still agree
    in their two bits a quarter of the time."""
    differ = a ^ b
    differ = (differ | (differ >> np.uint8(1))) & _EVEN
    return 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / COORDINATES / 0.75


def slack(threshold: float) -> float:
    """Four standard errors of the similarity that sketches estimate for a pair at ``threshold``."""
    agree = 0.25 + 0.75 * threshold
    return 4 * (agree * (1 - agree) / COORDINATES) ** 0.5 / 0.75


def plain_runs(texts: list[str | None]) -> list[bytes]:
    """Each text's word runs as hashes, as often as they occur."""
    runs, owner, _ = word_runs(texts)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [runs[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def exact_similarity(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the ``plain_runs`` in ``a`` and ``b``, pair by pair."""
    runs = np.frombuffer(b"".join([*a, *b]), np.uint64)
    sizes = [len(x) // 8 for x in [*a, *b]]
    pair = np.repeat(np.r_[np.arange(len(a)), np.arange(len(b))], sizes)
    keys = mix(runs + mix(pair.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    keys, pair, left = keys[order], pair[order], order < sum(sizes[: len(a)])
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    counts = np.diff(np.r_[first, len(keys)])
    in_a = np.add.reduceat(left.astype(np.int64), first) if len(first) else first
    weigh = lambda n: np.where(n > 0, 1 + np.log(np.maximum(n, 1)), 0)
    one, two = weigh(in_a), weigh(counts - in_a)
    common = np.bincount(pair[first], np.minimum(one, two), len(a))
    return common / np.maximum(np.bincount(pair[first], np.maximum(one, two), len(a)), 1e-12)


def follow_leaders(bucket: np.ndarray, sketches: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(which rows lead, linked rows, the leader and similarity of each link) for rows sorted by bucket.
    Every row of a bucket is compared with each of its leaders."""
    group = np.cumsum(np.r_[False, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    free, leads = np.ones(len(bucket), bool), np.zeros(len(bucket), bool)
    rows, linked, leaders, alike = np.arange(len(bucket)), [], [], []
    while len(rows):
        first = rows[free[rows]]
        first = first[np.r_[True, group[first[1:]] != group[first[:-1]]]]
        leader = np.full(group[-1] + 1, -1)
        leader[group[first]] = first
        ahead = leader[group[rows]]
        same = similarity(sketches[rows], sketches[ahead])
        close = (rows != ahead) & (same >= least)
        linked.append(rows[close])
        leaders.append(ahead[close])
        alike.append(same[close])
        leads[first] = True
        free[first] = free[rows[close]] = False
        still = np.zeros(group[-1] + 1, bool)
        still[group[free.nonzero()[0]]] = True
        rows = rows[still[group[rows]]]
    join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
    return leads, join(linked), join(leaders), join(alike)


def _link(least: float, sure: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            old = 0 if carried is None else len(carried)
            rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            bucket, ids = rows["bucket"].to_numpy(), rows["text_id"].to_numpy()
            sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
            leads, linked, leaders, alike = follow_leaders(bucket, sketches, least)
            new = leads.copy()
            new[:old] = False
            yield pd.DataFrame({"bucket": bucket[new], "text_id": ids[new], "sketch": rows["sketch"][new], "leader": None})
            linked, leaders = linked[alike >= sure], leaders[alike >= sure]
            yield pd.DataFrame({"bucket": bucket[linked], "text_id": ids[linked], "sketch": None, "leader": ids[leaders]})
            carried = rows[leads & (bucket == bucket[-1])] if len(rows) else None
    return run


def _linked(rows: DataFrame, threshold: float) -> DataFrame:
    """Leaders (``leader`` null) of the buckets, as far as each partition holds them, and sure links to them."""
    spread = F.xxhash64("bucket", "text_id")
    return rows.sortWithinPartitions("bucket", spread).mapInPandas(
        _link(threshold, threshold + slack(threshold)), "bucket long, text_id long, sketch binary, leader long")


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for piece in pieces(batch["text"]):
            rows = batch.iloc[piece]
            yield pd.DataFrame({"text_id": rows["text_id"], "runs": plain_runs(list(rows["text"]))})


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows that come sorted by ``keys``, in tables that hold all rows of their keys."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
        if waiting and last.all() and (waiting[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
            waiting.append(batch)
            continue
        whole = pd.concat([*waiting, batch[~last]], ignore_index=True)
        if len(whole):
            yield whole
        waiting = [batch[last]]
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


PART = ["bucket", "low", "high"]


def _close_pairs(rows: pd.DataFrame, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, other rows, estimates) of the pairs that a table of whole parts has to compare and that are estimated at
    ``least`` or more: of different classes, from the part's two blocks, and in no earlier bucket together."""
    bucket, low, high, block, classes = (rows[c].to_numpy() for c in (*PART, "block", "component"))
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    bands = np.stack(rows["bands"])
    at, step = np.arange(len(rows)), 0
    while len(at):
        step += 1
        at = at[at + step < len(rows)]
        at = at[(bucket[at] == bucket[at + step]) & (low[at] == low[at + step]) & (high[at] == high[at + step])]
        one = at[(classes[at] != classes[at + step]) & ((block[at] != block[at + step]) | (low[at] == high[at]))]
        same = similarity(sketches[one], sketches[one + step])
        one, same = one[same >= least], same[same >= least]
        first = np.argmax(bands[one] == bands[one + step], axis=1)
        here = bands[one, first] == bucket[one]
        yield one[here], one[here] + step, same[here]


def _with_partner(least: float):
    """The rows that have a close pair to decide."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, PART):
            paired = np.zeros(len(rows), bool)
            for one, two, _ in _close_pairs(rows, least):
                paired[one] = paired[two] = True
            yield rows.loc[paired, ["bucket", "text_id"]]
    return run


def _joining(threshold: float):
    """Links between classes, as many as it takes to connect what the parts' close pairs connect."""
    least, sure = threshold - slack(threshold), threshold + slack(threshold)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, PART):
            ids, runs = rows["text_id"].to_numpy(), rows["runs"].to_numpy()
            length = rows["runs"].str.len().to_numpy() // 8
            group, links = np.unique(rows["component"], return_inverse=True)[1], []

            def join(pairs: np.ndarray) -> None:
                for i, j in pairs:
                    if group[i] != group[j]:
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]

            for one, two, estimate in _close_pairs(rows, least):
                pairs = np.stack([one, two], axis=1)
                join(pairs[estimate >= sure])
                pairs = pairs[estimate < sure]
                while len(pairs):
                    pairs = pairs[group[pairs[:, 0]] != group[pairs[:, 1]]]
                    n = 1 + np.searchsorted(np.cumsum(length[pairs].sum(axis=1)), TOGETHER)
                    now, pairs = pairs[:n], pairs[n:]
                    # Sums of weights differ in their last digits with the order of the runs.
                    join(now[exact_similarity(list(runs[now[:, 0]]), list(runs[now[:, 1]])) >= threshold - 1e-9])
            yield pd.DataFrame(links, columns=["a", "b"])
    return run


def _with_classes(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` that their text lies in."""
    return rows.join(found.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))


def _dealt(spots: DataFrame, found: DataFrame) -> DataFrame:
    """Buckets that hold several classes, cut to parts in which each two of their texts from different classes meet once.

    ``spots`` has ``bucket``, ``text_id`` and ``weight``, the text's share of a block. A bucket's largest class and
    the others are cut to blocks. A part is two blocks (``low``, ``high``) of which at least one is of the others, so
    a large class isn't compared with itself."""
    homes = _with_classes(spots, found)
    sizes = homes.groupBy("bucket", "component").agg(F.sum("weight").alias("weight")).groupBy("bucket").agg(
        F.max(F.struct("weight", "component")).alias("largest"), F.sum("weight").alias("all"), F.count("*").alias("classes"))
    blocks = lambda weight: F.greatest(F.ceil(weight), F.lit(1)).cast("int")
    sizes = sizes.filter("classes > 1").select(
        "bucket", F.col("largest.component").alias("largest"), blocks(F.col("largest.weight")).alias("inner"),
        blocks(F.col("all") - F.col("largest.weight")).alias("outer"))
    other = F.col("component") != F.col("largest")
    place = lambda n: F.pmod(F.xxhash64("text_id"), F.col(n)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.when(other, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1))
    return (homes.join(sizes, "bucket").withColumn("block", F.when(other, place("outer")).otherwise(F.col("outer") + place("inner")))
            .select("bucket", "text_id", "component", "block", met.alias("met"))
            .select("bucket", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "text_id", "component"))


def _parts(dealt: DataFrame, texts: DataFrame) -> DataFrame:
    return dealt.join(texts, "text_id").repartition(*PART).sortWithinPartitions(*PART)


def _links_across(spots: DataFrame, signatures: DataFrame, texts: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join all classes of ``found`` with a pair of texts of ``threshold`` similarity in one of the
    buckets ``spots``. ``texts`` gives the text of each text_id."""
    dealt = _dealt(spots.withColumn("weight", F.lit(1 / CROWD)), found)
    near = stored(_parts(dealt, signatures).mapInPandas(_with_partner(threshold - slack(threshold)), "bucket long, text_id long").distinct())
    needed = texts.join(near.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"])
    runs = stored(needed.select("text_id", "text").mapInPandas(_runs, "text_id long, runs binary"))
    weighed = near.join(runs.select("text_id", F.greatest(F.length("runs") / CROWD_BYTES, F.lit(1 / CROWD)).alias("weight")), "text_id")
    return _parts(_dealt(weighed, found), signatures.join(runs, "text_id")).mapInPandas(_joining(threshold), "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for edges (a, b): the smallest node that each node is connected to.

    Each pass points every node at the smallest of its neighbours, first among the larger
    ones and then among the smaller ones, until all edges lead straight to a component's
    smallest node. Passes grow with the logarithm of a component's length."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionByName(least.filter("low < a").select("a", F.col("low").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
                       .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _signed(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, ``text_hash``, and the sketch and bands of its words, which ``text_id`` stands for."""
    return stored(docs.select("doc_id", "text", "text_hash").mapInPandas(
        _signatures, "doc_id long, text_hash long, text_id long, sketch binary, bands array<long>"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))


def _text_classes(docs: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """(``node``, ``component``) for every text_id that is connected to others."""
    texts = stored(signed.filter("text_id is not null").groupBy("text_id").agg(
        F.min("text_hash").alias("text_hash"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")))
    buckets = texts.select("text_id", F.explode("bands").alias("bucket"))
    busy = buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    spots = stored(buckets.join(busy, "bucket", "left_semi"))
    near = stored(_linked(spots.join(texts.select("text_id", "sketch"), "text_id"), threshold))
    leaders = near.filter("leader is null").select("bucket", "text_id", "sketch").repartition("bucket")
    links = near.unionByName(_linked(leaders, threshold)).filter("leader is not null")
    found = components(links.select(F.col("text_id").alias("a"), F.col("leader").alias("b")))
    wordings = docs.join(texts.select("text_id", "text_hash"), "text_hash").select("text_id", "text")
    across = _links_across(spots, texts.select("text_id", "sketch", "bands"), wordings, found, threshold)
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest doc_id among the
    documents that it is connected to by links of ``threshold`` similarity or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Equal texts (up to
    white space and ASCII case) are one class. A text without words is like no other, so it
    is a class of its own; rows without a doc_id are left out, but still connect others. Where rows repeat a
    doc_id, each has the class of its own text. Pairs that sketches estimate within ``slack`` of the threshold are
    decided by the exact similarity of their texts."""
    docs = _keyed(docs)
    signed = _signed(docs)
    found = _text_classes(docs, signed, threshold)
    smallest = _with_classes(signed.filter("text_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("least")), found)
    classes = smallest.groupBy("component").agg(F.min("least").alias("class_id"))
    classes = smallest.join(classes, "component").select("text_id", "class_id")
    return (signed.filter("doc_id is not null").select("doc_id", "text_id").join(classes, "text_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, keeping one row of each near-duplicate class: that with the smallest doc_id, rows
    without one last. Texts without words are like no other, but of rows that are alike in doc_id and text one stays."""
    keyed = _keyed(docs)
    signed = _signed(keyed)
    found = _text_classes(keyed, signed, threshold)
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    rows = signed.groupBy("text_id", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    firsts = _with_classes(rows.filter("text_id is not null").groupBy("text_id").agg(F.min(F.struct(row.alias("row"), "copies")).alias("first")), found)
    kept = firsts.groupBy("component").agg(F.min("first").alias("first")).select("first.row.doc_id", "first.row.text_hash", "first.copies")
    kept = stored(kept.unionByName(rows.filter("text_id is null").select("doc_id", "text_hash", "copies"))
                  .withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}))

    def rows_of(some: DataFrame) -> DataFrame:
        return docs.join(some, docs["doc_id"].cast("long").eqNullSafe(F.col("_doc_id")) & (
            F.xxhash64(docs["text"].cast("string")) == F.col("_text_hash")), "left_semi")

    if not kept.filter("copies > 1").head(1):
        return rows_of(kept)
    return rows_of(kept.filter("copies = 1")).unionByName(rows_of(kept.filter("copies > 1")).dropDuplicates(["doc_id", "text"]))
