"""A temperature model that adds a random forest to the polynomial one.

The polynomial follows the broad course of the temperature; the forest learns what it leaves over, such as thresholds and
effects that hold only in some places or seasons. All trees grow together, one pass over the rows for each few levels.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.model import temperature as mp
from aerocast.operators.timeseries import LABEL

TREES = 40
DEPTH = 8
LEAF_ROWS = 10


def add_trees(polynomial: PipelineModel, train: DataFrame) -> PipelineModel:
    """Grow a forest on what ``polynomial``, fitted to ``train``, leaves over, and join the two into one model.

    It scores rows as the polynomial model does, with the same inputs and columns.
    """
    rest = polynomial.transform(train).select("features", (F.col(f"`{LABEL}`") - F.col(mp.PREDICTION)).alias("left_over"))
    forest = RandomForestRegressor(featuresCol="features", labelCol="left_over", predictionCol="rest", numTrees=TREES, maxDepth=DEPTH,
                                   minInstancesPerNode=LEAF_ROWS, seed=0)
    both = SQLTransformer(statement=f"SELECT * EXCEPT ({mp.PREDICTION}, rest), {mp.PREDICTION} + rest AS {mp.PREDICTION} FROM __THIS__")
    return PipelineModel([*polynomial.stages, forest.fit(rest), both])
