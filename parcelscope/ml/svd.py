"""Uncentred truncated SVD of a vector column.

The d x d Gram matrix A^T A is accumulated across the cluster with MLlib's
``RowMatrix`` (a tree aggregation of per-partition partial sums), so only a
d x d matrix reaches the driver, whatever the number of rows. Its
eigenvectors are the right singular vectors of A. Each is signed so that its
entry of largest magnitude is positive, and rows are projected onto them in
Arrow batches on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def valid_vectors(df: DataFrame, col: str) -> tuple[DataFrame, int | None]:
    """Rows whose vector is present, finite and of the most common length; and that length."""
    v = F.col(col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    clean = df.where(v.isNotNull() & finite)
    common = (clean.groupBy(F.size(v).alias("n")).count()
              .orderBy(F.desc("count"), F.desc("n")).limit(1).collect())
    if not common:
        return clean.limit(0), None
    length = common[0]["n"]
    return clean.where(F.size(v) == length), length


def fit_right_singular_vectors(vectors: DataFrame, col: str, k: int, weight: str | None = None) -> np.ndarray:
    """The top ``k`` right singular vectors (d x k) of the rows of ``col``.

    With ``weight``, each row counts ``weight`` times (its vector is scaled by
    the square root), which lets repeated vectors be stored once.
    """
    cols = [col] + ([weight] if weight else [])

    def to_vector(row):
        x = np.asarray(row[0], dtype=np.float64)
        if weight:
            x = x * np.sqrt(float(row[1]))
        return Vectors.dense(x)

    gram = RowMatrix(vectors.select(*cols).rdd.map(to_vector)).computeGramianMatrix().toArray()
    eigvals, eigvecs = np.linalg.eigh(gram)
    order = np.argsort(eigvals)[::-1][: min(k, gram.shape[0])]
    basis = eigvecs[:, order]
    signs = np.sign(basis[np.argmax(np.abs(basis), axis=0), np.arange(basis.shape[1])])
    signs[signs == 0] = 1.0
    return basis * signs


def projection(col: Column, basis: np.ndarray) -> Column:
    """Dot products of each vector with the basis columns, as array<double>.

    The basis is d x k (bounded by the vector length), shipped to executors
    with the function.
    """
    basis = np.ascontiguousarray(basis, dtype=np.float64)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            out.append(None if v is None else (np.asarray(v, dtype=np.float64) @ basis).tolist())
        return pd.Series(out)

    return project(col)


def truncated_svd(df: DataFrame, col: str, k: int = 50, out: str = "components") -> DataFrame:
    """Append ``out``: the projection of each valid vector onto the top ``k`` singular vectors.

    Rows left out of the fit (missing, non-finite or odd-length vectors) get NULL.
    """
    valid, length = valid_vectors(df, col)
    if length is None:
        return df.withColumn(out, F.lit(None).cast("array<double>"))
    basis = fit_right_singular_vectors(valid, col, k)
    v = F.col(col)
    ok = v.isNotNull() & (F.size(v) == length) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return df.withColumn(out, projection(F.when(ok, v), basis))
