"""The temperature model: inputs, the fitting stages, the deterministic split, training, tuning and scoring."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.model import validation
from aerocast.model.least_squares import ExactLeastSquares, ExactLeastSquaresModel, period_factors, product_terms
from aerocast.operators.timeseries import LABEL, PLACE

# The 18 model inputs, in the order the feature vector holds them.
FEATURES = ["latitude", "longitude", "wind_speed", "msl", "sp", "ssrd", "tcc", "date_unix",
            "sine_day", "cosine_day", "sine_year", "cosine_year", "time_of_day", "time_of_year",
            "t2m", "2t_lag_1h", "2t_lag_2h", "2t_lag_3h"]
KEY = ["date_unix", *PLACE]
PREDICTION = "prediction"
TEST_EVERY = 5  # one hour in five is held out

# Relative singular-value cut-offs of the centred, standardized design (see least_squares).
# EXACT_RCOND keeps every direction the data determine, reaching the least-squares optimum.
# MODEL_RCOND also leaves out directions that vary less than 1/1000 of the strongest one: with few
# grid points, products such as sp*latitude are almost collinear on the grid but not at stations,
# so weakly determined combinations would extrapolate wildly to station inputs. No penalty term
# is added; the fit is the minimum-norm least-squares solution at that numerical rank.
EXACT_RCOND = 1e-10
MODEL_RCOND = 1e-3


def features_complete(df: DataFrame, features: list[str] = FEATURES) -> Column:
    """True when none of the model inputs is null or NaN."""
    cond = F.lit(True)
    for c in features:
        q = F.col(f"`{c}`")
        cond = cond & q.isNotNull() & ~F.isnan(q.cast("double"))
    return cond


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")


def expansion(degree: int = 2) -> PolynomialExpansion:
    return PolynomialExpansion(degree=degree, inputCol="features", outputCol="poly")


def scaler() -> StandardScaler:
    """Divides every term by its sample standard deviation; the mean is not subtracted."""
    return StandardScaler(withMean=False, withStd=True, inputCol="poly", outputCol="scaled")


def model_pipeline(degree: int = 2, rcond: float = MODEL_RCOND) -> Pipeline:
    """Assemble, expand to all monomials up to ``degree``, scale, and fit least squares."""
    return Pipeline(stages=[assembler(), expansion(degree), scaler(),
                            ExactLeastSquares(featuresCol="scaled", labelCol=LABEL, predictionCol=PREDICTION,
                                              rcond=rcond)])


def split_column(date_unix: str = "date_unix") -> Column:
    """'test' or 'train' from the key alone: one hour in five per place, with a per-place phase.

    Every run, partitioning and subset gives the same assignment, and each place's consecutive
    hours hold out exactly one in five.
    """
    hour = F.floor(F.col(date_unix) / 3600)
    phase = F.pmod(F.xxhash64(*[F.col(c) for c in PLACE]), F.lit(TEST_EVERY))
    return F.when(F.pmod(hour + phase, F.lit(TEST_EVERY)) == 0, F.lit("test")).otherwise(F.lit("train"))


def split(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = frame.withColumn("_split", split_column())
    return (tagged.where(F.col("_split") == "train").drop("_split"),
            tagged.where(F.col("_split") == "test").drop("_split"))


def fit(frame: DataFrame, degree: int = 2, rcond: float = MODEL_RCOND) -> PipelineModel:
    return model_pipeline(degree, rcond).fit(frame)


def predict(model: PipelineModel, frame: DataFrame, out: str = LABEL) -> DataFrame:
    """Score rows holding the 18 inputs; the forecast lands in ``out`` and work columns are dropped."""
    scored = model.transform(frame)
    return scored.drop("features", "poly", "scaled").withColumnRenamed(PREDICTION, out)


def assembled_features(frame: DataFrame) -> DataFrame:
    """The 18 inputs of each row as one ordered array of doubles."""
    return assembler().transform(frame).select(*KEY, vector_to_array("features").alias("features"))


def polynomial_terms(frame: DataFrame, degree: int = 2) -> DataFrame:
    stages = Pipeline(stages=[assembler(), expansion(degree)]).fit(frame)
    return stages.transform(frame).select(*KEY, vector_to_array("poly").alias("poly"))


def scaled_terms(frame: DataFrame, degree: int = 2) -> DataFrame:
    stages = Pipeline(stages=[assembler(), expansion(degree), scaler()]).fit(frame)
    return stages.transform(frame).select(*KEY, vector_to_array("scaled").alias("scaled"))


DEGREES = [2, 3]
REG_PARAMS = [0.1, 0.01, 0.001]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]


def fold_column(n_folds: int = 3) -> Column:
    """Deterministic fold number from the key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in KEY], F.lit(7)), F.lit(n_folds)).cast("int")


def fold_factors(train: DataFrame, degree: int = 2, n_folds: int = 3) -> dict[int, np.ndarray]:
    """Per fold, the triangular factor of its expanded rows and labels; one pass over ``train``."""
    rows = train.select(fold_column(n_folds).alias("period"), F.array(*[F.col(f"`{c}`").cast("double") for c in FEATURES]).alias("x"),
                        F.col(LABEL).cast("double").alias("y"))
    return period_factors(rows, product_terms(len(FEATURES), degree))


def linear_model(degree: int, intercept: float, slopes: np.ndarray) -> PipelineModel:
    """The model with these coefficients of the expanded inputs."""
    return PipelineModel([assembler(), expansion(degree), ExactLeastSquaresModel(
        featuresCol="poly", predictionCol=PREDICTION, coefficients=slopes.tolist(), intercept=intercept)])


def tune(train: DataFrame, n_folds: int = 3) -> tuple[PipelineModel, dict]:
    """Cross-validate degree, penalty and its L1 share, and refit the best setting on all of ``train``.

    Returns the model and its setting, with the mean validation RMSE as ``cv_rmse``. All settings of a degree are judged,
    and the best refitted, from one pass over the rows. Ties keep the first setting in grid order (degree slowest).
    """
    best = None
    for degree in DEGREES:
        folds = fold_factors(train, degree, n_folds)
        training = validation.training_factors(folds)
        for reg, l1 in itertools.product(REG_PARAMS, ELASTIC_NET_PARAMS):
            error = validation.mean_rmse(folds, training, lambda r: validation.penalized(r, reg, l1))
            if best is None or error < best[0]:
                best = error, degree, reg, l1, folds
    error, degree, reg, l1, folds = best
    intercept, slopes = validation.penalized(np.linalg.qr(np.vstack([*folds.values()]), mode="r"), reg, l1)
    return linear_model(degree, intercept, slopes), {"degree": degree, "reg_param": reg, "elastic_net_param": l1, "cv_rmse": error}
