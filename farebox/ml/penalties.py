"""Linear regressions for many penalties from one pass over the rows.

The squared error of a linear model depends on the rows only through the
sums of products of features and label. Spark computes these once; each
penalty is then solved, and its error on other rows measured, without
reading a row again. The sums hold one number per pair of features, which
follows the number of categories, not of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products(rows: DataFrame, features: str, label: str) -> np.ndarray:
    """Sums of products of every two of: the features, 1 and the label."""
    joined = VectorAssembler(inputCols=[features, "_one", label], outputCol="_all").transform(
        rows.select(features, F.lit(1.0).alias("_one"), F.col(label).cast("double").alias(label))).select("_all")
    return RowMatrix(MLUtils.convertVectorColumnsFromML(joined, "_all")).computeGramianMatrix().toArray()


def solve(sums: np.ndarray, l1: float, l2: float, tolerance: float = 1e-9, rounds: int = 10_000) -> np.ndarray:
    """Weights of the features, then the intercept, which bears no penalty.

    Minimises half the mean squared error + l1 * sum |w| + l2 / (2 * s) * sum w²,
    where s is the label's standard deviation, as Spark's regression does
    when features aren't standardised.
    """
    n, means = sums[-2, -2], sums[-2] / sums[-2, -2]
    spread = sums / n - np.outer(means, means)
    among, with_label, deviation = spread[:-2, :-2], spread[:-2, -1], np.sqrt(max(spread[-1, -1], 0.0))
    w = np.zeros(len(with_label))
    if deviation > 0:
        among = among + l2 / deviation * np.eye(len(w))
        if l1 == 0:
            w = np.linalg.lstsq(among, with_label, rcond=1e-10)[0]
        else:
            # One weight at a time, the others held, until none moves.
            used = np.flatnonzero(np.diag(among) > 1e-12)
            for _ in range(rounds):
                moved = 0.0
                for i in used:
                    pull = with_label[i] - among[i] @ w + among[i, i] * w[i]
                    new = np.sign(pull) * max(abs(pull) - l1, 0.0) / among[i, i]
                    moved, w[i] = max(moved, abs(new - w[i])), new
                if moved < tolerance:
                    break
    return np.append(w, means[-1] - means[:-2] @ w)


def mean_squared_error(sums: np.ndarray, weights: np.ndarray) -> float | None:
    """Error of ``weights`` on the rows behind ``sums``; None without rows."""
    signs = np.append(-weights, 1.0)
    return float(signs @ sums @ signs / sums[-2, -2]) if sums[-2, -2] else None
