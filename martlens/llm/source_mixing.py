"""Mixing sources to target weights by pivotal rounding, in DataFrame functions only.

Each source has a target number of words. Its documents should each be taken
``target / size of the source`` times, which is rarely a whole number. The whole part is
taken as it is; the fractions are rounded together. Two documents duel: words move
from one to the other, chosen at random by odds that keep both expectations, until one
fraction is 0 or 1. That one is decided and the other meets the next document. So the
words taken from a source change by less than one document's size in all.

The duels run as a tree: within blocks of documents first, then among what the blocks
have left over, level by level, until each source has a single undecided document.
Randomness comes from hashes of the seed and the document, so a rerun agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm.lineage import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK = 256
#: Levels of blocks; BLOCK ** LEVELS documents of a source are more than four billion.
LEVELS = 4
WORD = r"[^\x20\x09-\x0D]+"
_EPS = 1e-9


def word_count(text: Column) -> Column:
    """Number of words split by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size and any others) with each source's ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of
    all sizes. No target exceeds ``most`` times its source's size; what that leaves is
    shared again by weight. Sources by rising size per weight reach their bound first, so
    the final share per weight is the first one under which the next source stays below
    its bound. One row per source."""
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))) - 1
    ranked = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    by_bound = Window.orderBy(F.col("source_size") / F.col("_weight"), "source")
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    shared = ranked.withColumn("_share", left / weight_left)
    fits = F.col("_share") * F.col("_weight") <= most * F.col("source_size")
    share = F.min_by(F.when(fits, F.col("_share")), F.when(fits, F.col("source_size") / F.col("_weight"))).over(everything)
    bound = (most * F.col("source_size")).cast("double")
    return (shared.withColumn("target", F.least(bound, F.coalesce(share * F.col("_weight"), bound)))
            .select(*sizes.columns, "target"))


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / float(1 << 53)


def _duel(held: Column, met: Column) -> Column:
    """The state after the undecided document ``held`` meets ``met``: the loser or winner
    joins ``done``, the other one is held. Fractions times sizes keep their sum."""
    a, b = held["open"], met
    to_b = F.least(a["fraction"] * a["size"], (1 - b["fraction"]) * b["size"])
    to_a = F.least(b["fraction"] * b["size"], (1 - a["fraction"]) * a["size"])
    gives = b["luck"] * (to_a + to_b) < to_a
    moved = F.when(gives, to_b).otherwise(-to_a)

    def after(doc: Column, gain: Column) -> Column:
        fraction = doc["fraction"] + gain / doc["size"]
        exact = F.when(fraction < _EPS, 0.0).when(fraction > 1 - _EPS, 1.0).otherwise(fraction)
        return F.struct(doc["key"].alias("key"), doc["size"].alias("size"), exact.alias("fraction"), doc["luck"].alias("luck"))

    new_a, new_b = after(a, -moved), after(b, moved)
    a_done = new_a["fraction"].isin(0.0, 1.0)
    return F.when(a.isNull(), F.struct(b.alias("open"), held["done"].alias("done"))).otherwise(
        F.struct(F.when(a_done, new_b).otherwise(new_a).alias("open"),
                 F.concat(held["done"], F.array(F.when(a_done, new_a).otherwise(new_b))).alias("done")))


def _round_blocks(rows: DataFrame) -> DataFrame:
    """One level of the tree: per source and block, the decided documents and the open one."""
    doc = F.struct("key", "size", "fraction", "luck")
    kind = "struct<key:bigint,size:double,fraction:double,luck:double>"
    start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
    return (rows.groupBy("source", "block").agg(F.sort_array(F.collect_list(doc)).alias("docs"))
            .select("source", "block", F.aggregate("docs", start, _duel).alias("state")))


def first_block(spread: Column, units: Column) -> Column:
    """The lowest block of one of a source's ``units``, of about ``BLOCK`` units each, by a hash."""
    return F.pmod(spread, F.ceil(units / BLOCK))


def block_above(block: Column, step: int) -> Column:
    """The block of level ``step`` that takes in ``block``, as one of ``BLOCK``. The last level has a single one."""
    return F.floor(block / BLOCK) if step < LEVELS - 1 else F.lit(0).cast("long")


def _round_fractions(units: DataFrame) -> DataFrame:
    """(source, key, extra) for units (source, key, size, fraction, luck, units): ``extra`` is
    1 for those rounded up. ``units`` is the source's number of units."""
    level, decided = _round_blocks(units.withColumn("block", first_block(F.xxhash64("key", "luck"), F.col("units")))), []
    for step in range(1, LEVELS):
        level = stored(level) if step == 1 else level
        decided.append(level.select("source", F.explode("state.done").alias("doc")))
        level = _round_blocks(level.select("source", block_above(F.col("block"), step).alias("block"), "state.open.*"))
    decided.append(level.select("source", F.explode("state.done").alias("doc")))
    last = level.select("source", F.col("state.open").alias("doc"))
    decided.append(last)
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.unionByName(more)
    return rows.select("source", F.col("doc.key").alias("key"),
                       (F.col("doc.luck") < F.col("doc.fraction")).cast("int").alias("extra"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """How often to take each document so that sources come out at their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. One row per
    source and doc_id: ``size`` in words, the source's ``source_size`` and ``target``, and
    ``copies`` from 0 to ``most``. Rows that repeat a doc_id within a source are taken or left
    together, ``rows`` says how many they are and ``size`` is that of all. A null source is
    a source, and comes last. A text without words fills no target: it is taken as often
    as the whole part says. An empty table gives no rows."""
    units = (docs.select(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
                         word_count(F.col("text")).alias("size"))
             .groupBy("source", "doc_id").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    units = stored(units)
    targets = source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units")),
                             weights, most)
    wanted = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    planned = (units.withColumnRenamed("source", "_source")
               .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
               .withColumn("whole", F.floor(wanted + _EPS).cast("int"))
               .withColumn("fraction", F.greatest(wanted - F.col("whole"), F.lit(0.0))))
    dueling = planned.filter((F.col("size") > 0) & (F.col("fraction") > _EPS)).select(
        "source", F.col("doc_id").alias("key"), F.col("size").cast("double").alias("size"), "fraction",
        _uniform(seed, F.col("doc_id")).alias("luck"), "units")
    extra = _round_fractions(dueling).withColumnsRenamed({"source": "_source", "key": "_key"})
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_key"))
    return planned.join(extra, same, "left").select(
        "source", "doc_id", "rows", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))


def take_mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it."""
    copies = mix_sources(docs, weights, most, seed).filter("copies > 0").select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_doc_id"), F.col("copies").alias("_copies"))
    same = docs["source"].cast("string").eqNullSafe(F.col("_source")) & docs["doc_id"].cast("long").eqNullSafe(F.col("_doc_id"))
    return (docs.join(copies, same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns)))
