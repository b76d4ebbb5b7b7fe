"""Fingerprints of a dataset that prove, row by row, what belongs to it.

Rows are the leaves of one hash tree per group, and the groups' roots are those of a tree
over them. Whoever holds the root can check a single row with a short proof: the hashes
of its siblings on the way up.

Levels are built 1,024 nodes at a time and stored. A node's row links to its ancestor ten
levels up and holds the siblings in between. To verify, a recursive query climbs these
links from every leaf at once, appends the siblings to the proof and folds the digest of the
row as received. It reaches the root that the manifest names only if the row is unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm.lineage import stored

#: Levels that one link spans; 2 ** LEVELS nodes are hashed in one place.
LEVELS = 10
#: Name of the tree over the groups' roots; groups' own trees have longer names.
TOP = ""

#: Digests are kept as bytes, but hashed as hexadecimal text.
HASHED = "unhex(sha2(lower(hex({})), 256))"
#: A digest below a link's ``siblings`` carried up to its end; a place's last binary digit tells right from left.
FOLDED = f"""aggregate({{siblings}}, named_struct('hash', {{digest}}, 'place', {{place}}), (below, sibling) -> named_struct(
  'hash', {HASHED.format("if(below.place % 2 = 1, concat(sibling, below.hash), concat(below.hash, sibling))")},
  'place', below.place div 2)).hash"""
JOINED = "aggregate({}, {}, (proof, sibling) -> concat(proof, sibling))"

CLIMB = f"""
WITH RECURSIVE climb(row, leaf, subroot, parent, proof, folded) AS (
  SELECT row, hash, cast(null AS binary), parent, {JOINED.format("siblings", "x''")},
         {FOLDED.format(siblings="siblings", digest="received", place="place")}
  FROM {{leaves}}
  UNION ALL
  SELECT c.row, c.leaf, coalesce(c.subroot, n.subroot), n.parent, {JOINED.format("n.siblings", "c.proof")},
         {FOLDED.format(siblings="n.siblings", digest="c.folded", place="n.place")}
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT * FROM climb WHERE parent = {{root}} LIMIT ALL
"""


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, ``:`` and its text; ``-`` if null."""
    parts = (F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in columns)
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``key``, ``hash``, ...) with their ``place`` in their tree by key, from 0, and the
    tree's number of ``leaves``. Rows are sorted in ranges, and ranges numbered by how many rows come before
    them, so no tree has to fit one task."""
    order = ["tree", "key", "hash"]
    spread = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    spread = spread.withColumn("_range", F.shiftright("_at", 33))
    ranges = spread.groupBy("tree", "_range").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "_range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    return spread.join(ranges, ["tree", "_range"]).withColumn("place", F.col("_at") + F.col("shift")).drop("_at", "_range", "shift")


def _halved(hashes: Column) -> Column:
    """The level above ``hashes``: every two consecutive ones together, a last single one alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / 2).cast("int")), lambda i: F.unhex(F.sha2(F.lower(F.hex(
        F.concat(F.get(hashes, i * 2), F.coalesce(F.get(hashes, i * 2 + 1), F.lit(b""))))), 256)))


def _linked(rows: DataFrame, stage: int) -> DataFrame:
    """One link for each node of (``tree``, ``place``, ``leaves``, ``hash``, ...): its ``parent``, the ``siblings`` on the way
    (empty where a node has none) and the ancestor's hash, ``above``."""
    width = 2**LEVELS
    # A tree of n nodes has as many levels left as n - 1 has binary digits.
    steps = F.when(F.col("leaves") > 1, F.least(F.length(F.bin(F.col("leaves") - 1)), F.lit(LEVELS))).otherwise(0)
    node = F.struct((F.col("place") % width).alias("place"), "hash", *(c for c in rows.columns if c not in ("tree", "place", "leaves", "hash")))
    blocks = rows.groupBy("tree", "leaves", F.floor(F.col("place") / width).alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    climbed = F.filter(F.array(*map(F.lit, range(LEVELS))), lambda level: level < steps)
    blocks = blocks.withColumn("climbed", climbed).withColumn("levels", F.aggregate(
        "climbed", F.array(F.col("nodes.hash")), lambda levels, _: F.concat(levels, F.array(_halved(F.element_at(levels, -1))))))
    sibling = lambda level: F.coalesce(F.get(F.get("levels", level), F.call_function(
        "shiftright", F.col("each.place").cast("int"), level).bitwiseXOR(F.lit(1))), F.lit(b""))
    return blocks.select("tree", "leaves", "block", "climbed", "levels", F.explode("nodes").alias("each")).select(
        "tree", "leaves", "block", "each.*", F.transform("climbed", sibling).alias("siblings"),
        F.element_at("levels", -1)[0].alias("above"),
        F.concat_ws("/", F.lit(stage + 1).cast("string"), F.col("block").cast("string"), "tree").alias("parent"))


def _links_above(links: DataFrame, stage: int) -> tuple[list[DataFrame], DataFrame, int]:
    """All links above those of ``stage``, the trees' roots (``tree``, ``hash``, ``node``) and their stage."""
    found = []
    while True:
        stage += 1
        level = stored(links.groupBy("tree", F.col("block").alias("place"), F.col("parent").alias("node")).agg(
            F.first("above").alias("hash"), F.ceil(F.first("leaves") / 2**LEVELS).alias("leaves")))
        if not level.filter("leaves > 1").head(1):
            return found, level.select("tree", "hash", "node"), stage
        links = stored(_linked(level, stage))
        found.append(links)


def verify_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check every row as received against it.

    ``rows`` has ``tree`` (the group's name, null allowed), ``key`` (the order within the group), ``leaf`` (the row's
    ``record_digest`` in the manifest) and ``received`` (that of the copy to check); any other columns
    are returned too. Groups are ordered by name, null first, by their bytes. Adds ``leaf``, ``subroot``,
    the group's root; ``root``; ``proof_sha256``, a digest of the siblings from the leaf up; ``folded_root``, what the
    received row leads to; and ``verified``. Rows that repeat a key are leaves of their own, ordered by digest. A null key
    comes first. A group of one row has its leaf as subroot. An empty table gives no rows."""
    own = F.struct(*(F.col(c) for c in rows.columns if c not in ("tree", "key", "leaf", "received")), F.lit(None).alias("_"))
    name = F.coalesce(F.concat(F.lit("1"), F.col("tree").cast("string")), F.lit("0"))
    leaves = stored(_linked(_placed(rows.select(
        name.alias("tree"), "key", F.unhex("leaf").alias("hash"), F.unhex("received").alias("received"), own.alias("row"))), 0))
    lower, subroots, stage = _links_above(leaves, 0)
    # The groups' roots are the leaves of the top tree.
    tops = stored(_linked(_placed(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("key"), "hash", "node")), stage))
    upper, roots, _ = _links_above(tops, stage)
    link = lambda links, subroot: links.select("node", "parent", "place", "siblings", subroot.cast("binary").alias("subroot"))
    nodes = reduce(DataFrame.unionByName, [link(tops, F.col("hash")), *(link(n, F.lit(None)) for n in lower + upper)])
    top = roots.select("node", F.lower(F.hex("hash")).alias("hash")).first() or {"node": "", "hash": None}
    text = lambda digest: F.lower(F.hex(digest))
    root = F.lit(top["hash"]).cast("string")
    return rows.sparkSession.sql(CLIMB, leaves=leaves, nodes=nodes, root=top["node"]).select(
        "row.*", text("leaf").alias("leaf"), text("subroot").alias("subroot"), root.alias("root"),
        F.sha2(text("proof"), 256).alias("proof_sha256"), text("folded").alias("folded_root"),
        (text("folded") == root).alias("verified")).drop("_")
