"""Ordinary least squares that reaches the best attainable fit even when the design is singular.

The degree-2 expansion of the model inputs is rank deficient (sin^2 + cos^2 = 1 repeats the
intercept, and within one model year time_of_year is date_unix minus a constant), which makes
iterative solvers stop short of the optimum and makes normal equations lose half the digits. This
estimator solves the problem by a tall-skinny QR factorization:

1. every partition reduces its rows ``[1, x, y]`` to the triangular factor R of their QR
   decomposition (a (p+2) x (p+2) matrix, whatever the number of rows);
2. the per-partition factors are regrouped into a few tasks that stack and factor them again;
3. the driver stacks the remaining few factors, factors once more and solves the small triangular
   least-squares problem with an SVD, giving the minimum-norm solution. Singular values below
   ``rcond`` times the largest (in the centred problem) count as zero.

Prediction is a native expression (``zip_with`` and ``aggregate`` over the feature array), so the
fitted model scores tables and streams without Python workers, and a reloaded model predicts bit for
bit as before.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGED = 8          # tasks whose factors one task merges
R_SCHEMA = "r array<double>, k int, w int"


def _stack_factor(blocks: list[np.ndarray], width: int) -> np.ndarray:
    """The R factor of the row-wise stack of ``blocks``."""
    return np.linalg.qr(np.vstack(blocks), mode="r") if blocks else np.zeros((0, width))


def _row_factors():
    """mapInPandas function: rows (x, y) of a partition -> one R factor of [1, x, y] (k rows, w columns).

    Task functions import nothing from this package, so executors need only numpy and pandas.
    """
    def run(batches):
        import numpy as np
        import pandas as pd
        r = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy())
            a = np.column_stack([np.ones(len(x)), x, pdf["y"].to_numpy(dtype=float)])
            r = np.linalg.qr(a if r is None else np.vstack([r, a]), mode="r")
        if r is not None:
            yield pd.DataFrame({"r": [r.ravel()], "k": [r.shape[0]], "w": [r.shape[1]]})
    return run


def _merge_factors():
    """mapInPandas function: several R factors -> the R factor of their stack."""
    def run(batches):
        import numpy as np
        import pandas as pd
        blocks = [np.asarray(r).reshape(k, w) for pdf in batches for r, k, w in zip(pdf["r"], pdf["k"], pdf["w"])]
        if blocks:
            r = np.linalg.qr(np.vstack(blocks), mode="r")
            yield pd.DataFrame({"r": [r.ravel()], "k": [r.shape[0]], "w": [r.shape[1]]})
    return run


def solve_factor(r: np.ndarray, rcond: float | None = None) -> tuple[float, np.ndarray]:
    """Minimum-norm least-squares (intercept, coefficients) from the R factor of [1, x, y].

    QR orthogonalizes every later column against the leading column of ones, so the trailing block
    ``R[1:, 1:]`` is the R factor of the centred problem. The slopes are solved there, where every
    scaled term has unit variance and ``rcond`` (relative to the largest singular value) measures
    real collinearity rather than the size of column means; the intercept follows from the first row.
    """
    p = r.shape[1] - 2
    r = r if r.shape[0] >= p + 2 else np.vstack([r, np.zeros((p + 2 - r.shape[0], p + 2))])
    slopes, *_ = np.linalg.lstsq(r[1:p + 1, 1:p + 1], r[1:p + 1, p + 1], rcond=rcond)
    intercept = (r[0, p + 1] - r[0, 1:p + 1] @ slopes) / r[0, 0]
    return float(intercept), slopes


def product_terms(n: int, degree: int) -> np.ndarray:
    """Which of ``n`` values make up each product of up to ``degree`` of them, one column each, as ``PolynomialExpansion`` orders them.

    Products of fewer values are filled up with number ``n``, which stands for a one.
    """
    products = sorted(c[::-1] for d in range(1, degree + 1) for c in itertools.combinations_with_replacement(range(n), d))
    return np.array([c + (n,) * (degree - len(c)) for c in products]).T


def period_factors(rows: DataFrame, products: np.ndarray | None = None) -> dict[int, np.ndarray]:
    """One R factor of [1, x, y] for each ``period`` (int) of ``rows`` (period, x, y), all from one pass.

    With ``products``, x stands for those of its values (see ``product_terms``). They are formed in the tasks, some rows at a time.
    There are as many tasks as can run at once, whatever the number of rows: a factor of many terms takes more room than its rows.
    """
    def factor(batches):
        import numpy as np
        import pandas as pd

        def terms(x):
            return x if products is None else np.prod([np.column_stack([x, np.ones(len(x))])[:, i] for i in products], axis=0)

        held = {}
        for pdf in batches:
            for period, whole in pdf.groupby("period"):
                for at in range(0, len(whole), 4096):
                    part = whole.iloc[at:at + 4096]
                    a = np.column_stack([np.ones(len(part)), terms(np.stack(part["x"].to_numpy())), part["y"].to_numpy(dtype=float)])
                    held[period] = np.linalg.qr(np.vstack([held[period], a]) if period in held else a, mode="r")
        for period, r in held.items():
            yield pd.DataFrame({"period": [period], "r": [r.ravel()], "w": [r.shape[1]]})

    def merge(batches):
        import numpy as np
        import pandas as pd
        held = {}
        for pdf in batches:
            for period, r, w in zip(pdf["period"], pdf["r"], pdf["w"]):
                blocks = [held[period]] if period in held else []
                held[period] = np.linalg.qr(np.vstack([*blocks, np.asarray(r).reshape(-1, w)]), mode="r")
        for period, r in held.items():
            yield pd.DataFrame({"period": [period], "r": [r.ravel()], "w": [r.shape[1]]})

    schema = "period int, r array<double>, w int"
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    factors = rows.coalesce(tasks).mapInPandas(factor, schema)
    while tasks > MERGED // 2:
        tasks = -(-tasks // MERGED)
        factors = factors.repartition(tasks).mapInPandas(merge, schema)
    stacked: dict[int, list[np.ndarray]] = {}
    for f in factors.collect():
        stacked.setdefault(f["period"], []).append(np.asarray(f["r"]).reshape(-1, f["w"]))
    return {period: _stack_factor(blocks, blocks[0].shape[1]) for period, blocks in stacked.items()}


def solve_scaled(r: np.ndarray, rcond: float) -> tuple[float, np.ndarray]:
    """As ``solve_factor``, with every term first divided by its standard deviation, which the factor holds as well.

    The coefficients returned are those of the terms as they came.
    """
    spread = np.linalg.norm(r[1:, 1:-1], axis=0)
    # A constant term differs from its mean by rounding only.
    scale = np.where(spread > 1e-12 * np.abs(r[0, 1:-1]), spread, np.inf)
    scaled = r.copy()
    scaled[:, 1:-1] /= scale
    intercept, slopes = solve_factor(scaled, rcond)
    return intercept, slopes / scale


class ExactLeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol,
                        DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with an intercept and no penalty, solved by a distributed tall-skinny QR."""

    rcond = Param(Params._dummy(), "rcond", "relative singular-value cut-off of the final solve",
                  typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", rcond=1e-10):
        super().__init__()
        self._setDefault(rcond=1e-10, featuresCol="features", labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ExactLeastSquaresModel":
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        rows = dataset.select(vector_to_array(F.col(fcol)).alias("x"), F.col(f"`{lcol}`").cast("double").alias("y"))
        factors = rows.mapInPandas(_row_factors(), R_SCHEMA)
        groups = max(1, int(math.sqrt(max(1, dataset.sparkSession.sparkContext.defaultParallelism))))
        merged = factors.repartition(groups).mapInPandas(_merge_factors(), R_SCHEMA).collect()
        if not merged:
            raise ValueError("no rows to fit")
        width = merged[0]["w"]
        r = _stack_factor([np.asarray(m["r"]).reshape(m["k"], width) for m in merged], width)
        intercept, coef = solve_factor(r, self.getOrDefault(self.rcond))
        model = ExactLeastSquaresModel(featuresCol=fcol, predictionCol=self.getPredictionCol(),
                                       coefficients=[float(c) for c in coef], intercept=intercept)
        return self._copyValues(model)


class ExactLeastSquaresModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = intercept + coefficients . features, as a native Spark expression."""

    coefficients = Param(Params._dummy(), "coefficients", "term coefficients", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", coefficients=None, intercept=0.0):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def prediction_column(self, features):
        coefs = F.array(*[F.lit(float(c)) for c in self.getOrDefault(self.coefficients)])
        terms = F.zip_with(vector_to_array(features), coefs, lambda x, c: x * c)
        return F.aggregate(terms, F.lit(self.getOrDefault(self.intercept)), lambda acc, t: acc + t)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.prediction_column(F.col(self.getFeaturesCol())))
