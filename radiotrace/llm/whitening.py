"""PCA whitening of embeddings without computing a covariance matrix.

Golub-Kahan-Lanczos bidiagonalisation (Golub and Kahan, 1965) of the centred rows X alternates

    alpha u = X v - beta u'        beta v' = X^T u - alpha v

so that X V = U B for a small bidiagonal B, whose SVD gives the components and their standard
deviations. Each u has one entry per row and is stored on the executors with the rows; each v has
one entry per dimension and is stored on the driver. Both bases are fully reorthogonalised.
Each step is one pass over the cached rows, and there is at most one step per dimension.
Passes are read-only: the few u vectors since the last snapshot are recomputed rather than stored.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.llm.arrays import sliced_udf
from radiotrace.llm.matrices import (
    CachedBlocks,
    is_finite_vector,
    matrix_of,
    sum_over_batches,
    matrix_to_vectors,
)
from radiotrace.llm.rows import column

_EPSILON = np.finfo(np.float64).eps


class Whitening(NamedTuple):
    """A whitening model fitted on ``n_rows`` vectors. All variances are population variances.

    Attributes:
        components: Unit vectors as rows, in descending order of standard deviation. The
            largest-magnitude entry of each is positive.
        deviations: The standard deviation along each component.
        total_variance: The sum of the variances of all dimensions.
        n_steps: The number of Lanczos steps run.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float
    n_steps: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def accepts(self, vector: Column) -> Column:
        """Check that a vector is finite and has the fitted length."""
        return is_finite_vector(vector) & (F.size(vector) == len(self.mean))


class _LazyCentredRows:
    """Rows that are pickled uncentred; ``centred`` is recomputed on each deserialisation."""

    def __init__(self, raw_rows: np.ndarray, mean: np.ndarray) -> None:
        self._stored = raw_rows, mean
        self.centred = raw_rows - mean

    def __reduce__(self) -> tuple:
        return type(self), self._stored


class _Block(NamedTuple):
    """A block of rows with its slice of the left Lanczos vectors.

    ``left`` holds one finalised u per row; ``draft`` is the next u before reorthogonalisation and
    normalisation.
    """

    rows: _LazyCentredRows
    left: np.ndarray
    draft: np.ndarray | None


def fit(vectors: DataFrame, n_components: int, vector: str = "embedding") -> Whitening:
    """Compute the leading principal components of all valid vectors, to double precision.

    A vector is valid if it is finite and has the most common length among finite vectors (ties go
    to the longer). Rows are not deduplicated. Zero-variance directions cannot be whitened and are
    dropped, so an empty table, or copies of one vector, yield no components. Components with equal
    variance form an arbitrary orthonormal basis of their subspace. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError("There must be at least one component.")
    finite_df = vectors.select(column(vector).cast("array<double>").alias("x")).filter(
        is_finite_vector(F.col("x"))
    )
    width_counts = finite_df.groupBy(F.size("x").alias("width")).count()
    width, n_rows = width_counts.orderBy(F.desc("count"), F.desc("width")).first() or (
        0,
        0,
    )
    if not n_rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0)
    valid_df = finite_df.filter(F.size("x") == width)
    mean, total_variance = _compute_mean_and_total_variance(valid_df)
    # Rounding error in the mean and the products can alone produce standard deviations this large.
    noise_floor = width * _EPSILON * (np.linalg.norm(mean) + np.sqrt(total_variance))
    with CachedBlocks(
        valid_df, partial(_build_block, mean=mean), n_rows * width, replay=True
    ) as blocks:
        bidiagonal, right_basis = _bidiagonalise(
            blocks, width, n_rows * total_variance, n_components
        )
    _, singular_values, rotation = np.linalg.svd(bidiagonal)
    deviations = singular_values[:n_components] / np.sqrt(n_rows)
    deviations = deviations[deviations > noise_floor]
    components = rotation[: len(deviations)] @ right_basis
    largest_entries = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    components *= np.sign(largest_entries)
    return Whitening(
        n_rows, mean, components, deviations, total_variance, len(right_basis)
    )


def whiten(
    vectors: DataFrame,
    model: Whitening,
    vector: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add a column with each vector centred, projected onto the components and scaled to unit variance.

    All rows are kept and no shuffle is needed. Vectors that the model does not accept map to null,
    and an existing ``output`` column is replaced.
    """
    if not model.n_rows:
        return vectors.withColumn(output, F.lit(None).cast("array<double>"))
    mean = model.mean
    projection = model.components.T / model.deviations

    def project(batch: pa.Array) -> pa.Array:
        is_valid = np.asarray(batch.is_valid())
        whitened = matrix_to_vectors((matrix_of(batch, len(mean)) - mean) @ projection)
        return whitened.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    valid_vector = F.when(
        model.accepts(column(vector)), column(vector).cast("array<double>")
    )
    return vectors.withColumn(
        output, sliced_udf(project, "array<double>")(valid_vector)
    )


def identity_error(
    whitened_df: DataFrame, model: Whitening, vector: str = "whitened"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training rows this validates the fit; on new rows it measures embedding drift. Null
    vectors are skipped. Returns 0 if there are no vectors or no components.
    """
    n_components = len(model.deviations)
    if not n_components:
        return 0.0

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(matrix_of(batch["x"], n_components), 0, 1, axis=1)
        return augmented.T @ augmented

    sums = sum_over_batches(
        whitened_df.select(column(vector).alias("x")),
        compute_moments,
        (n_components + 1, n_components + 1),
    )
    if not sums[0, 0]:
        return 0.0
    means = sums / sums[0, 0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max())


def _compute_mean_and_total_variance(df: DataFrame) -> tuple[np.ndarray, float]:
    # Clamp the mean to [min, max] so that a constant dimension centres to exactly zero.
    dimension_stats = (
        df.select(F.posexplode("x").alias("dimension", "x"))
        .groupBy("dimension")
        .agg(F.expr("least(greatest(avg(x), min(x)), max(x))"), F.var_pop("x"))
    )
    _, mean, variance = np.array(sorted(dimension_stats.collect())).T
    return mean.copy(), float(variance.sum())


def _bidiagonalise(
    blocks: CachedBlocks, width: int, squared_norm: float, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return B and the v vectors as rows. ``squared_norm`` is the squared Frobenius norm of X."""
    rng = np.random.default_rng(0)
    tolerance = width * _EPSILON * np.sqrt(squared_norm)
    right_basis = np.zeros((0, width))
    alphas = []
    betas = []
    next_v = np.zeros(width)
    overlaps = np.zeros(0)
    alpha = 0.0
    beta = 0.0
    while True:
        # On breakdown (the Krylov subspace is exhausted), restart from a random orthogonal vector.
        next_v = next_v if beta else _orthogonalise(rng.normal(size=width), right_basis)
        v = next_v / np.linalg.norm(next_v)
        right_basis = np.vstack([right_basis, v])
        overlaps, u_squared_norm, xt_u = blocks.advance(
            partial(_multiply_by_v, v=v, overlaps=overlaps, alpha=alpha, beta=beta),
            _multiply_by_u,
        )
        alpha = np.sqrt(max(u_squared_norm - overlaps @ overlaps, 0.0))
        alpha = alpha if alpha > tolerance else 0.0
        next_v = (
            _orthogonalise(xt_u / alpha - alpha * v, right_basis) if alpha else 0 * v
        )
        beta = np.linalg.norm(next_v)
        beta = beta if beta > tolerance else 0.0
        alphas.append(alpha)
        bidiagonal = np.diag(alphas) + np.diag(betas, 1)
        if len(right_basis) == width or _has_converged(
            bidiagonal, beta, squared_norm, n_components
        ):
            return bidiagonal, right_basis
        betas.append(beta)


def _has_converged(
    bidiagonal: np.ndarray, beta: float, squared_norm: float, n_components: int
) -> bool:
    """Check that the leading singular triplets have converged and no larger one can remain.

    Small residuals are not sufficient, because the recurrence can miss a repeated singular value.
    The variance outside the Krylov subspace must also be too small to contain one.
    """
    if len(bidiagonal) <= n_components:
        return False
    left_vectors, singular_values, _ = np.linalg.svd(bidiagonal)
    residuals = beta * np.abs(left_vectors[-1, :n_components])
    remaining_squared_norm = abs(squared_norm - singular_values @ singular_values)
    converged = np.all(residuals <= _EPSILON * singular_values[0])
    return (
        converged
        and singular_values[n_components] ** 2 + remaining_squared_norm
        <= singular_values[n_components - 1] ** 2
    )


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Apply two passes of Gram-Schmidt, which is enough to reach working precision."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _build_block(batch: pa.RecordBatch, mean: np.ndarray) -> _Block:
    rows = matrix_of(batch["x"], len(mean))
    with np.errstate(over="ignore"):
        rows_float32 = rows.astype(np.float32)
    stored_rows = rows_float32 if np.array_equal(rows_float32, rows) else rows
    return _Block(_LazyCentredRows(stored_rows, mean), np.zeros((0, len(rows))), None)


def _multiply_by_v(
    block: _Block, v: np.ndarray, overlaps: np.ndarray, alpha: float, beta: float
) -> _Block:
    """Orthonormalise the pending u using its ``overlaps`` and norm, then compute the next one."""
    rows, left_basis, pending_u = block
    product = rows.centred @ v
    if pending_u is None:
        return _Block(rows, left_basis, product)
    u = (
        (pending_u - overlaps @ left_basis) / alpha
        if alpha
        else np.zeros(len(pending_u))
    )
    return _Block(rows, np.vstack([left_basis, u]), product - beta * u)


def _multiply_by_u(block: _Block) -> tuple[np.ndarray, float, np.ndarray]:
    """Return a block's partial products of the pending u with the earlier u vectors, itself and X."""
    rows, left_basis, pending_u = block
    return left_basis @ pending_u, pending_u @ pending_u, pending_u @ rows.centred
