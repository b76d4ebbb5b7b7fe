"""Approximate nearest neighbours that give up early on vectors that are too far.

Vectors are dealt to lists around centres, and a query looks into the lists whose centres
are nearest. All vectors are turned by one random rotation, so any few of their columns
are a fair sample of the distance. Columns are read in blocks; after each, a test compares
the distance so far with the k-th best found, and drops vectors that are almost surely further away.
Most are dropped after the first block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.block_search import matrix, search_blocks

#: Vectors that the centres are fitted to, at most; taken in the order of a hash of their vec_id.
SAMPLE = 8_192
LISTS = 64
PROBES = 44
COLUMNS = 16
#: Standard errors by which a partial distance must exceed the k-th best.
CERTAINTY = 2.1


def fit_centres(sample: np.ndarray, lists: int = LISTS, rounds: int = 8) -> np.ndarray:
    """Centres of ``sample`` by k-means."""
    distinct = np.unique(sample, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = nearest_centres(sample, centres, 1)[:, 0]
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in sample.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each vector, nearest first."""
    distance = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def scan(columns: list[np.ndarray], query: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to ``query``, for rotated vectors in blocks of columns."""
    size, dims = len(columns[0]), len(query)
    parts = np.split(query, np.cumsum([c.shape[1] for c in columns])[:-1])
    first = min(size, max(4 * k, 64))
    known = sum(((c[:first] - p) ** 2).sum(axis=1) for c, p in zip(columns, parts, strict=True))
    bound = np.partition(known, k - 1)[k - 1] if first >= k else np.inf
    rows, so_far, read = np.arange(first, size), np.zeros(size - first), 0
    for block, part in zip(columns, parts, strict=True):
        so_far = so_far + ((block[rows] - part) ** 2).sum(axis=1)
        read += len(part)
        slack = (1 + CERTAINTY / np.sqrt(read)) ** 2 if read < dims else 1 + 1e-9
        near = so_far <= bound * read / dims * slack
        rows, so_far = rows[near], so_far[near]
    rows, known = np.concatenate([np.arange(first), rows]), np.concatenate([known, so_far])
    last = np.partition(known, k - 1)[k - 1] if len(known) >= k else np.inf
    return rows[known <= last * (1 + 1e-9) + 1e-300]


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of a block with exact distances; its own row takes no part."""
    turn, found = rotation(vectors.shape[1]), []
    turned, asked = vectors @ turn, queries @ turn
    columns = [np.ascontiguousarray(turned[:, at : at + COLUMNS]) for at in range(0, turned.shape[1], COLUMNS)]
    for query_id, query, rotated in zip(query_ids, queries, asked, strict=True):
        # One more, as the query's own row may be there.
        rows = scan(columns, rotated, k + 1)
        rows = rows[ids[rows] != query_id]
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        top = np.lexsort((ids[rows], distance))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[top]], "score": distance[top]}))
    return pd.concat(found, ignore_index=True)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, lists: int = LISTS, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest vectors found per query by Euclidean distance: ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``, ties to the smaller vec_id.

    Both tables have ``vec_id`` and ``vector``, without nulls and each vec_id once; other columns are
    ignored. Centres are fitted to at most ``SAMPLE`` vectors of the commonest length; all
    vectors are indexed. Those of other lengths form one list per length. A query meets vectors of its own
    length other than the one with its vec_id. More ``probes`` find more of the true neighbours."""
    sized = lambda rows: rows.select("vec_id", "vector", F.size("vector").alias("dims"))
    common = sized(vectors).groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 0
    sample = sized(vectors).filter(F.col("dims") == dims).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()
    centres = fit_centres(matrix(sample["vector"]), lists) if len(sample) else np.zeros((1, 1))

    def dealt(n: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                own = (rows["dims"] == dims).to_numpy()
                chosen = [[0]] * len(rows)
                if own.any():
                    nearest = nearest_centres(matrix(rows["vector"][own]), centres, n)
                    for at, lists in zip(np.flatnonzero(own), nearest, strict=True):
                        chosen[at] = lists
                yield rows.assign(lists=chosen)
        return run

    def listed(rows: DataFrame, n: int) -> DataFrame:
        found = sized(rows).mapInPandas(dealt(n), "vec_id long, vector array<double>, dims int, lists array<int>")
        return found.withColumn("list", F.explode("lists")).drop("lists")

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(block["vec_id"].to_numpy(), matrix(block["vector"]),
                                asked["query_id"].to_numpy(), matrix(asked["query"]), k)

    return search_blocks(listed(vectors, 1), listed(queries, probes), ["dims", "list"], search, "double", k, F.asc)
