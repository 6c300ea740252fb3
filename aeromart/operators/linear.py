"""Restarted GMRES solver (Saad and Schultz, 1986) for sparse linear systems stored in a DataFrame.

Each pass over the matrix is a Spark job whose overhead far exceeds the arithmetic. The residual is therefore
split into several search directions, all processed in each pass (Grigori, Moufawad and Nataf, "Enlarged Krylov
subspace conjugate gradient methods for reducing communication", 2016).
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.errors import ConvergenceError
from aeromart.operators.keys import add_dimension_key
from aeromart.sources.scratch import materialize

TOLERANCE = 1e-13
DIRECTIONS_PER_STEP = 16
STEPS_PER_CYCLE = 50
MAX_CYCLES = 20
NORM_EPSILON = 1e-12


def solve(terms: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve for the ``value`` of each ``unknown``, given one ``equation`` of the same name per unknown.

    Each row of ``terms`` holds a ``coefficient`` and a contribution to the equation's ``target``; rows with
    the same equation and unknown are summed. As in MLlib, the matrix stays distributed and each step sends
    a few vectors of model parameters (e.g. one per airport) to the executors. The same algorithm is used at
    every size. It iterates until the true residual is within ``tolerance``, relative to the largest target
    and value, and raises ``ConvergenceError`` if it does not converge.
    """
    sum_exprs = (
        F.sum(name).cast("double").alias(name) for name in ("coefficient", "target")
    )
    terms = materialize(terms.groupBy("equation", "unknown").agg(*sum_exprs))
    diagonal = terms.filter(F.col("equation") == F.col("unknown"))
    unknowns = add_dimension_key(diagonal, ["unknown"], "index", after=-1)
    # Jacobi preconditioning: dividing by the diagonal puts frequent and rare unknowns on the same scale.
    row_scales = unknowns.selectExpr("equation", "index AS row", "coefficient AS scale")
    indexed_terms = terms.join(unknowns.select("unknown", "index"), "unknown").join(
        row_scales, "equation"
    )
    matrix_df = materialize(
        indexed_terms.groupBy("row").agg(
            F.collect_list(
                F.struct(
                    "index", (F.col("coefficient") / F.col("scale")).alias("factor")
                )
            ).alias("entries"),
            F.sum(F.col("target") / F.col("scale")).alias("target"),
        )
    )

    def evaluate_per_row(expression: str) -> np.ndarray:
        return (
            matrix_df.selectExpr("row", f"{expression} AS result")
            .toArrow()
            .sort_by("row")["result"]
            .to_numpy()
        )

    def multiply(vectors: np.ndarray) -> np.ndarray:
        product_sql = f"entry.factor * {_to_sql_array_literal(vectors.ravel())}[start + entry.index]"
        dot_product_sql = (
            f"aggregate(entries, 0D, (total, entry) -> total + {product_sql})"
        )
        offsets_sql = f"sequence(0, {vectors.size - 1}, {vectors.shape[1]})"
        return np.column_stack(
            evaluate_per_row(f"transform({offsets_sql}, start -> {dot_product_sql})")
        )

    residual = target = evaluate_per_row("target")
    solution = np.zeros(len(target))
    for _ in range(MAX_CYCLES):
        abs_tol = tolerance * (
            np.abs(target).max(initial=0) + np.abs(solution).max(initial=0)
        )
        if np.abs(residual).max(initial=0) <= abs_tol:
            return unknowns.selectExpr(
                "unknown", f"{_to_sql_array_literal(solution)}[index] AS value"
            )
        solution = solution + _compute_correction(multiply, residual, abs_tol)
        residual = target - multiply(solution[None])[0]
    raise ConvergenceError(
        f"the residual of {len(solution)} unknowns is still {np.abs(residual).max():.1e}"
    )


def _compute_correction(
    multiply: Callable[[np.ndarray], np.ndarray], residual: np.ndarray, abs_tol: float
) -> np.ndarray:
    """Run one GMRES cycle and return the correction that minimizes the residual over the enlarged Krylov subspace."""
    subdomain_ids = np.arange(len(residual)) * DIRECTIONS_PER_STEP // len(residual)
    directions = residual * (subdomain_ids == np.arange(DIRECTIONS_PER_STEP)[:, None])
    basis = images = image_basis = np.empty((0, len(residual)))
    for _ in range(STEPS_PER_CYCLE):
        if not len(new_vectors := _orthonormalize_against(basis, directions)):
            break
        directions = multiply(new_vectors)
        basis = np.vstack([basis, new_vectors])
        images = np.vstack([images, directions])
        image_basis = np.vstack(
            [image_basis, _orthonormalize_against(image_basis, directions)]
        )
        if np.abs(residual - image_basis @ residual @ image_basis).max() <= abs_tol:
            break
    return np.linalg.lstsq(images.T, residual)[0] @ basis


def _orthonormalize_against(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return orthonormal rows spanning the components of ``vectors`` orthogonal to an orthonormal ``basis``."""
    norms = np.linalg.norm(vectors, axis=1)
    vectors = vectors[norms > 0] / norms[norms > 0, None]
    # Reorthogonalize: the second projection removes rounding error left by the first.
    for _ in range(2):
        _, norms, singular_vectors = np.linalg.svd(
            vectors - vectors @ basis.T @ basis, full_matrices=False
        )
        vectors = singular_vectors[norms > NORM_EPSILON]
    return vectors


def _to_sql_array_literal(values: np.ndarray) -> str:
    """Format values as a SQL array expression that is parsed as one string rather than element by element."""
    return f"try_cast(split('{','.join(map(repr, values.tolist()))}', ',') AS ARRAY<DOUBLE>)"
