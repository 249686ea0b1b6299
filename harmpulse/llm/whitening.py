"""Whiten embedding vectors: their leading components, uncorrelated and of equal spread.

Vectors are put on a fixed grid of whole numbers first, so that sums are exact
and copies can be told. Every different vector counts once. Spark adds up the
covariance, a matrix as wide as the vectors. Its eigenvectors are found in
single precision and then corrected by matrix multiplications in extended
precision (the refinement of Ogita and Aishima). Eigenvalues too close for
single precision to tell apart leave their vectors mixed: each such cluster is
projected out and solved as a small problem of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmpulse.sources.tables import store_table

#: Grid steps for a length of 1, and the number of the step at 0.
STEPS, ORIGIN = 64, 1_000_000
#: Components that are returned at most.
COMPONENTS = 16
#: Corrections after which the refinement stops in any case; it needs two to four for each cluster within a cluster.
MOST_CORRECTIONS = 40
#: Components with a smaller share of the largest eigenvalue are rounding errors and have no spread to equalise.
LEAST_SHARE = 1e-12
_LIMIT = 2.0**40


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, grid): each vector's steps from the origin as little-endian 64-bit integers.

    Vectors that are null or hold null or non-finite entries are dropped.
    Entries of more than 2^40 steps are moved to that edge, so that sums stay exact.
    """
    schema = vectors.select(id_col, F.lit(b"").alias("grid")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            whole = batch.filter(lists.is_valid())
            lists = whole.column(1)
            entries = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # null entries become NaN
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            broken = np.diff(np.concatenate([[0], np.cumsum(~np.isfinite(entries))])[ends]) > 0
            steps = np.clip(np.floor(STEPS * np.nan_to_num(entries)), -_LIMIT, _LIMIT).astype("<i8")
            grid = pa.Array.from_buffers(pa.binary(), len(whole), [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(steps)])
            yield pa.RecordBatch.from_arrays([whole.column(0), grid], names=schema.names).filter(pa.array(~broken))

    return vectors.select(id_col, vector_col).mapInArrow(run, schema)


def _matrix(grids: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(grids.to_pylist()), "<i8").reshape(-1, size)


def _added_up(fit: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the numbers that ``part`` makes of a matrix of them; tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column(0), size))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["i", "n"])

    found = fit.select("grid").mapInArrow(run, f"i int, n {kind}").groupBy("i").agg(F.sum("n").alias("n"))
    return found.orderBy("i").toArrow()["n"].to_numpy()  # a number for each pair of dimensions at most


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix in extended precision, from approximate vectors."""
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    size, rounding = len(a), np.finfo(np.longdouble).eps
    for _ in range(MOST_CORRECTIONS):
        off = np.eye(size) - x.T @ x
        inside = x.T @ a @ x
        inside = (inside + inside.T) / 2  # rounding must not pull two close vectors apart unevenly
        values = np.diag(inside) / (1 - np.diag(off))
        error = 2 * (np.linalg.norm((inside - np.diag(values)).astype(float)) + np.linalg.norm(matrix) * np.linalg.norm(off.astype(float)))
        gaps = values - values[:, None]
        close = np.abs(gaps) <= max(error, size * rounding * np.abs(values).max())
        with np.errstate(divide="ignore", invalid="ignore"):
            change = np.where(close, off / 2, (inside + values * off) / gaps)
        x = x + x @ change
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        solved = _solve_clusters(a, x, values, close[np.ix_(order, order)])
        if np.abs(change).max() < 64 * rounding or (np.abs(change).max() < 1e-17 and not solved):
            break
    x = x + x @ (np.eye(size) - x.T @ x) / 2
    return values, x


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, close: np.ndarray) -> bool:
    """Turn the vectors of each run of close eigenvalues to the axes of the matrix within their space."""
    breaks = [0, *(np.flatnonzero(~np.diag(close, 1)) + 1).tolist(), len(values)]
    solved = False
    for start, end in zip(breaks, breaks[1:]):
        if end - start > 1:
            own = x[:, start:end]
            inner = own.T @ (a @ own - values[start:end].mean() * own)
            scale = np.abs(inner).max()
            if scale > 0:
                turned = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))[1][:, ::-1]
                x[:, start:end] = own @ turned
                solved = True
    return solved


def leading_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a covariance, correct to double precision."""
    scale = np.abs(covariance).max() or 1.0
    rough = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    values, vectors = refine(covariance / scale, rough)
    return (values * scale).astype(float), vectors.astype(float)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The leading components of every vector, whitened.

    One row per vector and component: the id, ``component`` from 1, ``n`` (the
    number of different vectors), ``deviation`` (the sum over dimensions of
    (n * x - sum of x)^2 on the grid, null beyond a long), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest difference between the whitened vectors'
    covariance and the identity.

    Vectors that are null, empty or hold null or non-finite entries are dropped,
    and so are those of another length than most. Copies get equal rows.
    Components without any spread have null in ``whitened``. An empty table gives no rows.
    """
    rows = store_table(on_grid(vectors, id_col, vector_col), "grid-vectors")
    fit = store_table(rows.select("grid").distinct(), "different-vectors")
    bytes_of = F.octet_length("grid")
    usual = fit.where(bytes_of > 0).groupBy(bytes_of.alias("bytes")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "bytes").first()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = vectors.select(id_col).schema
    for field in vectors.sparkSession.createDataFrame([], columns).schema:
        schema = schema.add(field)
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = usual["bytes"] // 8, usual["n"]
    rows, fit = rows.where(bytes_of == usual["bytes"]), fit.where(bytes_of == usual["bytes"])

    # Sums in whole numbers; what is left of the mean after its whole part is below one step.
    whole, left = np.divmod(_added_up(fit, size, lambda m: m.sum(axis=0), "long"), n)
    centred = lambda m: (m - whole) - left / n
    covariance = _added_up(fit, size, lambda m: (centred(m).T @ centred(m)).ravel(), "double").reshape(size, size) / n
    values, axes = leading_components(covariance)
    kept = min(components, size)
    spread = values[:kept] > LEAST_SHARE * max(values[0], 0)
    turn = axes[:, :kept] / np.sqrt(np.where(spread, values[:kept], np.inf))
    explained = values[:kept] / np.trace(covariance) if spread.any() else np.full(kept, np.nan)

    def moments(m: np.ndarray) -> np.ndarray:
        white = centred(m) @ turn
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    found = _added_up(fit, size, moments, "double") / n
    products, means = found[: kept * kept].reshape(kept, kept), found[kept * kept :]
    difference = np.abs(products - np.outer(means, means) - np.eye(kept))[np.ix_(spread, spread)]
    error = float(difference.max()) if spread.any() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                m = _matrix(batch.column(1), size)
                away = n * (m - whole) - left
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((away * away).sum(axis=1), mask=~fits).take(pa.array(np.repeat(np.arange(len(m)), kept)))
                white = pa.array((centred(m) @ turn).ravel(), mask=np.tile(~spread, len(m)))
                each = lambda values, kind: pa.array(np.tile(np.broadcast_to(values, kept), len(m)), kind)
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(m)), kept)))
                rest = [each(explained, pa.float64()) if spread.any() else pa.nulls(len(ids), pa.float64()), pa.array([error] * len(ids), pa.float64())]
                yield pa.RecordBatch.from_arrays([ids, each(np.arange(1, kept + 1), pa.int32()), each(n, pa.int64()), deviation, white, *rest], names=schema.names)

    return rows.mapInArrow(run, schema)
