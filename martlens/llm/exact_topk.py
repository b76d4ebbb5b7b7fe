"""Exact top-k by inner product, reading sorted lists in order and nothing else.

Every dimension is a list of vectors sorted by that component. A query reads each list
from the end that its own component favours. After reading down to some depth, a vector's
score is at least what has been read of it plus the worst the unread lists can hold, and at
most the same plus what comes next in them. Once the k-th best lower bound reaches the upper bound
of all outsiders, reading stops, and the few candidates left get their final scores.

All queries of a block read together: an entry is read if it lies beyond its list's
value at the current depth, so the bounds of all vectors are two matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.block_search import matrix, search_blocks, usable_vectors

#: Shares of every list that have been read when the bounds are compared.
DEPTHS = (0.25, 0.5, 0.75)
QUERIES_AT_ONCE = 128


def bounds(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(lower, upper) scores, vectors by queries, after ``depth`` entries of each of the sorted ``lists``."""
    liked, disliked = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    from_top, from_bottom = lists[len(lists) - depth], lists[depth - 1]
    upper = np.maximum(vectors, from_top) @ liked + np.minimum(vectors, from_bottom) @ disliked
    lower = (np.where(vectors >= from_top, vectors, lists[0]) @ liked
             + np.where(vectors <= from_bottom, vectors, lists[-1]) @ disliked)
    return lower, upper


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of a block, with exact scores; its own row takes no part."""
    lists, found = np.sort(vectors, axis=0), []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        asking = np.arange(at, min(at + QUERIES_AT_ONCE, len(queries)))
        for share in DEPTHS:
            lower, upper = bounds(vectors, lists, queries[asking], max(1, int(share * len(lists))))
            own = ids[:, None] == query_ids[asking]
            lower[own] = upper[own] = -np.inf
            kth = np.sort(np.partition(lower, -k, axis=0)[-k:], axis=0)[0] if len(ids) > k else np.full(len(asking), -np.inf)
            # Rounding may lower an upper bound a little.
            able = (upper >= kth - 1e-9 * np.abs(kth)) & ~own
            done = (able.sum(axis=0) <= max(4 * k, len(ids) // 8)) | (share == DEPTHS[-1])
            for column in np.flatnonzero(done):
                query, rows = asking[column], np.flatnonzero(able[:, column])
                scores = vectors[rows] @ queries[query]
                top = np.lexsort((ids[rows], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[rows[top]], "score": scores[top]}))
            asking = asking[~done]
            if not len(asking):
                break
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product per query: ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``, ties to the smaller vec_id.

    Both tables have ``vec_id`` and ``vector``, without nulls and each vec_id once; other columns
    are ignored. A query meets vectors of its own length other than the one with its vec_id, and gets fewer
    than ``k`` rows if there are fewer. Scores are exact for whole components as long as they fit 53 bits."""
    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_block(block["vec_id"].to_numpy(), matrix(block["vector"]),
                             asked["query_id"].to_numpy(), matrix(asked["query"]), k)

    sized = lambda rows: rows.select("vec_id", "vector", F.size("vector").alias("dims"))
    return search_blocks(sized(vectors), sized(queries), ["dims"], search, "double", k, F.desc)


def scaled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``rows`` (``vec_id``, ``embedding``) with whole components: floor(``scale`` * x)."""
    return usable_vectors(rows, zero=True).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * float(scale)).cast("double")))
