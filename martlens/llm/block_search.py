"""Bringing queries and vectors together in blocks of bounded size.

A search compares every query with every vector of a list. Both sides of a list are
cut into blocks by a hash of their ids, however large the list is, and each pair of blocks is one task's
work. It returns its best few per query; the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048


def usable_vectors(rows: DataFrame, zero: bool) -> DataFrame:
    """(``vec_id``, ``vector``) of the rows that can be searched: no null vector or id, no null or
    non-finite component, not empty, and not all zero unless ``zero``. Of rows that repeat a
    vec_id the smallest vector counts."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    if not zero:
        fine = fine & F.exists(vector, lambda x: x != 0)
    return (rows.filter("vec_id is not null and embedding is not null").filter(fine)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("vector")))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def search_blocks(vectors: DataFrame, queries: DataFrame, lists: list[str], search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  score: str, k: int, best: Callable[[str], Column]) -> DataFrame:
    """The ``k`` best answers per query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` and ``queries`` have ``vec_id``, ``vector`` and the columns ``lists`` that say which
    list they belong to. ``search`` gets a block of each, the queries as ``query_id`` and ``query``, and returns ``query_id``, ``vec_id``
    and ``score`` of at least the block's ``k`` best; ``best`` orders scores."""
    def cut(rows: DataFrame, most: int, own: str) -> DataFrame:
        return rows.groupBy(*lists).agg(F.ceil(F.count("*") / most).alias(own))

    blocks = cut(vectors, VECTORS_PER_BLOCK, "v_blocks").join(cut(queries, QUERIES_PER_BLOCK, "q_blocks"), lists)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    left = vectors.join(blocks, lists).withColumn("v", part("v_blocks")).withColumn("q", every("q_blocks"))
    right = queries.join(blocks, lists).withColumn("q", part("q_blocks")).withColumn("v", every("v_blocks"))
    keys = [*lists, "v", "q"]
    asked = right.select(*(F.col(c).alias(f"q_{c}") for c in keys), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    found = left.select(*keys, "vec_id", "vector").groupBy(*keys).cogroup(
        asked.groupBy(*(f"q_{c}" for c in keys))).applyInPandas(
        search, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(best("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
