"""Whitening embeddings along the leading directions of their covariance.

Spark sums the covariance; what is left is one small matrix, whatever the number of vectors.
Its leading eigenvalues are found by slicing the spectrum: the LDL^T factors of the
matrix less a shift have as many negative pivots as there are eigenvalues below the
shift. Counts at a few shifts give each eigenvalue an interval of its own, Rayleigh quotient
iteration converges there, and counts on both sides of the result prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import stored

COMPONENTS = 32
#: Eigenvalues closer than this part of the largest possible one are found together.
CLUSTER = 1e-9


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``: the negative pivots of LDL^T."""
    rest = matrix - shift * np.eye(len(matrix))
    least, below = np.finfo(float).eps * max(np.abs(matrix).max(), 1e-300), 0
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > least else -least
        below += pivot < 0
        side = rest[1:, 0]
        rest = rest[1:, 1:] - np.outer(side, side / pivot)
    return int(below)


def slice_spectrum(matrix: np.ndarray, most: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down, each with the number of eigenvalues in it, that hold the ``most`` largest:
    one each, or several that lie within ``CLUSTER``."""
    size = len(matrix)
    reach = np.abs(matrix).sum(axis=1).max() * (1 + 1e-9) + 1e-300
    todo, found = [(-reach, reach, 0, size)], []
    while todo and sum(n for *_, n in found) < most:
        low, high, below, upto = todo.pop()
        if upto - below == 1 or high - low <= CLUSTER * reach:
            found.append((low, high, upto - below))
            continue
        middle = (low + high) / 2
        at = min(max(count_below(matrix, middle), below), upto)
        todo += [part for part in ((low, middle, below, at), (middle, high, at, upto)) if part[3] > part[2]]
    return found


def _solve(matrix: np.ndarray, shift: float, start: np.ndarray) -> np.ndarray:
    nudge = np.finfo(float).eps * max(np.abs(matrix).max(), 1e-300)
    while True:
        try:
            return np.linalg.qr(np.linalg.solve(matrix - shift * np.eye(len(matrix)), start))[0]
        except np.linalg.LinAlgError:
            shift, nudge = shift + nudge, nudge * 2


def eigenvectors_in(matrix: np.ndarray, low: float, high: float, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` eigenvalues between ``low`` and ``high``, and their unit vectors as columns."""
    vectors = np.random.default_rng(number).standard_normal((len(matrix), number))
    rounding = np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    shift, best = (low + high) / 2, None
    for _ in range(200):
        vectors = _solve(matrix, shift, vectors)
        values, turn = np.linalg.eigh(vectors.T @ matrix @ vectors)
        vectors = vectors @ turn
        error = np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max()
        if best is not None and error >= best[0] / 2 and best[0] <= 16 * rounding:
            break
        if best is None or error < best[0]:
            best = error, values, vectors
        # Within its interval a single vector may follow its own quotient, which converges cubically.
        if number == 1 and low <= values[0] - error and values[0] + error <= high:
            shift = values[0]
    return best[1], best[2]


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.
    Directions without variance are left out. Raises ArithmeticError if a count contradicts a number."""
    if not np.abs(matrix).max(initial=0) > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = [], []
    for low, high, number in slice_spectrum(matrix, most):
        some, columns = eigenvectors_in(matrix, low, high, number)
        values += list(some[::-1])
        vectors.append(columns[:, ::-1])
    values = np.array(values)
    slack = 2 * CLUSTER * np.abs(matrix).sum(axis=1).max()
    for number, value in enumerate(values[:most]):
        above, upto = len(matrix) - count_below(matrix, value + slack), len(matrix) - count_below(matrix, value - slack)
        if not above <= number < upto:
            raise ArithmeticError(f"eigenvalue {number + 1} is none: {above} lie above it and {upto} reach it")
    keep = values[:most] > len(matrix) * np.finfo(float).eps * max(values[:1], default=0)
    columns, turn = np.linalg.qr(np.hstack(vectors)[:, :most])
    return values[:most][keep], (columns * np.sign(np.diag(turn)))[:, keep]


@dataclass(frozen=True)
class Whitening:
    """What whitening learnt: the number of vectors, their exact sums, the total variance, and the leading
    eigenvalues with their unit vectors as columns."""

    n: int
    sums: tuple[int, ...]
    variance: float
    values: np.ndarray
    vectors: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Whole-number vectors, centred without rounding them, on each component in its standard deviations."""
        whole = np.array([s // self.n for s in self.sums])
        part = np.array([s % self.n / self.n for s in self.sums])
        return ((rows - whole) - part) @ self.vectors / np.sqrt(self.values)


def _products(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of the outer products of ``centred`` vectors. Each task adds up its own first."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = centred(np.stack(batch["vector"]))
                total += rows.T @ rows
        yield pd.DataFrame({"line": np.arange(size), "products": list(total)})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": part["line"][:1], "products": [np.sum(np.stack(part["products"]), axis=0)]})

    kind = "line int, products array<double>"
    lines = vectors.select("vector").mapInPandas(partial, kind).groupBy("line").applyInPandas(added, kind).orderBy("line").collect()
    return np.array([line["products"] for line in lines])


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Learn from all of ``vectors`` (``vector``: whole numbers, of one length); None without any.

    The driver holds one matrix of the vectors' length squared."""
    sums = (vectors.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim")
            .agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("total"), F.count("*").alias("n")).orderBy("dim").collect())
    if not sums:
        return None
    n, totals = sums[0]["n"], tuple(int(s["total"]) for s in sums)
    centre = Whitening(n, totals, 0.0, np.ones(len(sums)), np.eye(len(sums)))
    covariance = _products(vectors, centre.whiten, len(sums)) / n
    values, columns = leading_eigenvectors((covariance + covariance.T) / 2, most)
    return Whitening(n, totals, float(np.trace(covariance)), values, columns)


def of_one_length(vectors: DataFrame) -> DataFrame:
    """``vectors`` without null and empty ones and those of another than the commonest length."""
    lengths = vectors.filter(F.size("vector") > 0).groupBy(F.size("vector").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), "dims").first()
    return stored(vectors.filter(F.size("vector") == (common["dims"] if common else -1)))


def whiten(vectors: DataFrame, learnt: Whitening | None) -> DataFrame:
    """Every vector on the components that ``fit_whitening`` learnt from the same ``vectors``.

    ``vectors`` needs ``vector``, an array of whole numbers, of one length; other columns are kept. Rows come out once per
    component: ``component`` from 1 by falling variance, ``whitened``, ``explained`` (the component's part of the total
    variance) and ``identity_error``: how far the covariance of the whitened vectors, measured again over all rows, is
    from the identity. Repeated rows count again. Components without variance don't appear, so equal vectors and
    empty tables give no rows."""
    if learnt is None or not len(learnt.values):
        return vectors.limit(0).select("*", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("component", "int"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))))
    size = len(learnt.values)
    error = float(np.abs(_products(vectors, learnt.whiten, size) / learnt.n - np.eye(size)).max())

    @F.pandas_udf("array<double>")
    def projected(rows: pd.Series) -> pd.Series:
        return pd.Series(list(learnt.whiten(np.stack(rows))) if len(rows) else [], dtype=object)

    explained = F.array(*(F.lit(float(v / learnt.variance)) for v in learnt.values))
    return vectors.select("*", F.posexplode(projected("vector")).alias("_at", "whitened")).select(
        *vectors.columns, (F.col("_at") + 1).alias("component"), "whitened", F.get(explained, F.col("_at")).alias("explained"),
        F.lit(error).alias("identity_error"))
