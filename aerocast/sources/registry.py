"""The station registry as one JSON file: a single array of station objects, overwritten whole."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerocast.operators.stations import REGISTRY_COLUMNS, REGISTRY_SCHEMA


def save_registry(registry: DataFrame, folder: str) -> str:
    """Write the registry as one JSON array, one station object per line in seq order.

    The lines are sorted by seq and streamed by a single writer task into one file (a JSON array
    must be one file); no row ever holds the whole registry. ``folder`` is replaced. Null values
    are left out of the objects.
    """
    obj = F.to_json(F.struct(*[F.col(c) for c in REGISTRY_COLUMNS]))
    ends = registry.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if ends["lo"] is None:
        registry.sparkSession.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(folder)
        return folder
    line = F.concat(F.when(F.col("seq") == ends["lo"], F.lit("[")).otherwise(F.lit("")), obj,
                    F.when(F.col("seq") == ends["hi"], F.lit("]")).otherwise(F.lit(",")))
    registry.orderBy("seq").select(line.alias("value")).coalesce(1).write.mode("overwrite").text(folder)
    return folder


def load_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read a registry file with the fixed schema; absent keys are null, unknown keys ignored.

    A missing folder, or a file that is not a JSON array, gives no rows and no error.
    """
    schema = StructType.fromDDL(REGISTRY_SCHEMA)
    empty = spark.createDataFrame([], schema)
    try:
        first = spark.read.text(folder).where(F.trim("value") != "").limit(1).first()
    except AnalysisException:
        return empty
    if first is None or not first["value"].lstrip().startswith("["):
        return empty
    rows = spark.read.schema(schema).option("multiLine", True).option("mode", "DROPMALFORMED").json(folder)
    return rows.select(*REGISTRY_COLUMNS)
