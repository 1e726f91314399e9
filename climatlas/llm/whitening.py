"""Whitening vectors on their principal components, found by Lanczos bidiagonalisation.

The centred rows X are never gathered, nor is their covariance formed. Each step visits the
rows once: every task multiplies its rows by a short direction (Xv), subtracts what belongs to
the step before, and multiplies the result back (Xᵀu), so only sums as long as a vector leave a
task. Both sequences of directions are fully reorthogonalised. The singular values of the small
bidiagonal matrix are the deviations, up to the root of the number of rows, and its right
vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from climatlas.llm.storage import stored

COMPONENTS = 8
BLOCK_ROWS = 8192
#: Error of a singular triplet, as a share of the largest singular value, at which steps end.
TOLERANCE = 1e-14
#: Directions shorter than this, as a share of the rows' norm, are rounding errors.
_NOTHING = 1e-12


@dataclass
class Whitening:
    """What whitening needs: ``sums`` over ``n`` rows, and unit ``components`` with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The share of all variance that lies along each component."""
        return self.variances / self.total_variance

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ (self.components / np.sqrt(self.variances)[:, None]).T


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; for whole numbers only the division is rounded."""
    return (rows * n - sums) / n


def complete_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has finite entries only, and as many as the longest such vector."""
    finite = rows.where(F.col(column).isNotNull() & (F.size(column) > 0)
                        & F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    size = finite.agg(F.max(F.size(column))).first()[0]
    return finite.where(F.size(column) == (size or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _blocks(rows: DataFrame, column: str) -> DataFrame:
    """The vectors as matrices of many rows each, so that a visit reads few and large values."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = matrix(batch.column(0).slice(at, BLOCK_ROWS))
                yield pa.RecordBatch.from_pydict({"width": [block.shape[1]], "content": [block.tobytes()]})

    return stored(rows.select(column).mapInArrow(packed, "width long, content binary"), "vectors")


def _total(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of ``measure``, a short vector; one row for each task is collected."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for width, content in zip(batch.column("width").to_pylist(), batch.column("content")):
                total = total + measure(np.frombuffer(content.as_buffer()).reshape(-1, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": range(len(total)), "value": total})

    rows = (blocks.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
            .toArrow().sort_by("place"))
    return rows.column("value").to_numpy()


def _against(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along an orthonormal ``basis``; twice, to undo rounding."""
    if basis:
        known = np.array(basis)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
    return vector


def bidiagonalise(visit: Callable[[np.ndarray], np.ndarray], width: int, norm: float,
                  components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, whose Frobenius norm is ``norm``, and their right vectors.

    A left direction u is as long as X has rows, so it is kept as the short a with u = Xa.
    ``visit`` takes the matrix [a1 ... ak b] and returns, for w = Xb, the products of w with
    every Xai, with itself, and with X. When a direction vanishes, the steps go on from a new
    one until they have covered the whole space, so that equal singular values are all found.
    """
    draw = np.random.default_rng(0)
    left, images, right = [], [], []  # a, Xᵀu and v of every step
    diagonal, above = [], []
    v, beta, restarted = _unit(draw.standard_normal(width)), 0.0, False
    while True:
        right.append(v)
        b = v - beta * left[-1] if left else v
        seen = visit(np.column_stack([*left, b]))
        k = len(left)
        along, length, image = seen[:k], seen[k], seen[k + 1:]
        alpha = np.sqrt(max(0.0, length - along @ along))
        if alpha > _NOTHING * norm:
            for c, a, z in zip(along, left, images):
                b, image = b - c * a, image - c * z
            left.append(b / alpha)
            images.append(image / alpha)
        else:
            alpha = 0.0
            left.append(np.zeros(width))
            images.append(np.zeros(width))
        diagonal.append(alpha)
        rest = _against(images[-1], right)
        beta = float(np.linalg.norm(rest))
        u, values, vt = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        found = len(values) >= components and (beta * np.abs(u[-1, :components]) <= TOLERANCE * values[0]).all()
        if len(right) == width or (found and not restarted and beta > _NOTHING * norm):
            return values[:components], vt[:components] @ np.array(right)
        if beta > _NOTHING * norm:
            v = rest / beta
        else:
            v, beta, restarted = _unit(_against(draw.standard_normal(width), right)), 0.0, True
        above.append(beta)


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn the mean and the main components of complete vectors (``complete_vectors``).

    Directions without variance are left out, so equal rows have no component. None if there
    are no rows.
    """
    blocks = _blocks(vectors, column)
    found = _total(blocks, lambda x: np.r_[len(x), x.sum(axis=0)])
    if not len(found):
        return None
    n, sums = int(found[0]), found[1:]
    norm = float(np.sqrt(_total(blocks, lambda x: np.array([(centred(x, n, sums) ** 2).sum()]))[0]))

    def visit(directions: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            x = centred(x, n, sums)
            sides = x @ directions
            return np.r_[sides.T @ sides[:, -1], x.T @ sides[:, -1]]

        return _total(blocks, products)

    values, directions = bidiagonalise(visit, len(sums), norm, components) if norm else (np.zeros(0), np.zeros((0, len(sums))))
    real = values > _NOTHING * norm
    return Whitening(n, sums, directions[real], values[real] ** 2 / n, norm ** 2 / n)


def whiten(vectors: DataFrame, column: str, whitening: Whitening, name: str = "whitened") -> DataFrame:
    """All columns of complete vectors, and their whitened coordinates in ``name``."""
    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = whitening(matrix(batch.column(column)))
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield batch.append_column(name, pa.ListArray.from_arrays(offsets, found.ravel()))

    return vectors.mapInArrow(coordinates, StructType([*vectors.schema, StructField(name, ArrayType(DoubleType()))]))


def identity_error(vectors: DataFrame, column: str, whitening: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, in its worst entry."""
    size = len(whitening.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * (size + 1))
        for batch in batches:
            if batch.num_rows:
                w = whitening(matrix(batch.column(0)))
                total += np.r_[w.sum(axis=0), (w.T @ w).ravel()]
        yield pa.RecordBatch.from_pydict({"place": range(len(total)), "value": total})

    if not size:
        return 0.0
    total = (vectors.select(column).mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
             .toArrow().sort_by("place").column("value").to_numpy() / whitening.n)
    means = total[:size]
    return float(np.abs(total[size:].reshape(size, size) - np.outer(means, means) - np.eye(size)).max())
