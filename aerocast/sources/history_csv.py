"""The history table as CSV: header line, no index column, columns matched by name on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_CSV_TYPES = {"date_unix": "bigint"}  # every other column is DOUBLE


def write_history_csv(df: DataFrame, path: str) -> None:
    """One line per row under a header with the column names as they are; nulls as empty fields.

    ``path`` must not exist yet: an export never replaces earlier files.
    """
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)


def read_history_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read CSV written with a header, matching columns by header name whatever their order.

    Fields are read as text and cast by name (date_unix BIGINT, the rest DOUBLE); text doubles
    round-trip exactly, and 'NaN' reads back as NaN.
    """
    raw = spark.read.option("header", True).option("nullValue", "").option("enforceSchema", False).csv(path)
    names = columns or ["date_unix", "latitude", "longitude", "u10", "v10", "t2m", "msl", "sp", "ssrd", "tcc"]
    return raw.select(*[F.col(f"`{c}`").cast(HISTORY_CSV_TYPES.get(c, "double")).alias(c) for c in names])
