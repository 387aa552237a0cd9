"""Jobs that build, store, merge and export the hourly history table from grid messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import grids
from aerocast.session import run_folder
from aerocast.sources import history_store, tables
from aerocast.sources.history_csv import read_history_csv, write_history_csv

HISTORY_OUTPUT = ["date_unix", "latitude", "longitude", *grids.HISTORY_VARIABLES]


def grid_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages flattened to one row per message and grid point."""
    return grids.explode_points(tables.grid_messages(spark, data_dir))


def grid_decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.decode_report(tables.grid_messages(spark, data_dir))


def build_history_from(spark: SparkSession, messages: DataFrame, out_dir: str, shift_hours: int = 0) -> DataFrame:
    """Build the history from decoded messages, store it by day, and write the decode report beside it.

    Returns the stored table.
    """
    history = grids.build_history(messages, shift_hours=shift_hours)
    table = os.path.join(out_dir, "history")
    history_store.write_history(history, table)
    grids.decode_report(messages).where(F.col("failed_at").isNotNull()).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "decode_failures"))
    grids.undated_messages(messages).write.mode("errorifexists").parquet(os.path.join(out_dir, "undated_messages"))
    return history_store.read_history(spark, table).select(*HISTORY_OUTPUT)


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid messages to the stored wide hourly history, with true UTC valid times."""
    return build_history_from(spark, tables.grid_messages(spark, data_dir), run_folder(spark, "build_history"))


def build_history_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``build_history`` with valid times one hour late, for parity with models trained on such exports."""
    return build_history_from(spark, tables.grid_messages(spark, data_dir), run_folder(spark, "build_history_compat"),
                              shift_hours=1)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly built grid hours into a stored copy of the history table (a rerun changes nothing)."""
    store = os.path.join(run_folder(spark, "history_upsert"), "history")
    history_store.write_history(tables.read_table(spark, data_dir, "reanalysis_hourly"), store)
    history_store.merge_history(spark, store, grids.build_history(tables.grid_messages(spark, data_dir)))
    return history_store.read_history(spark, store).select(*HISTORY_OUTPUT)


def history_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV with a header and read it back with an explicit schema."""
    folder = os.path.join(run_folder(spark, "history_csv"), "csv")
    history = tables.read_table(spark, data_dir, "reanalysis_hourly")
    write_history_csv(history, folder)
    return read_history_csv(spark, folder)


# DuckDB statements of the same results, over the tables registered as views; tests compare them.
GRID_EXPLODE_SQL = """
SELECT path, message_no, (i - 1)::INTEGER AS pos, shortName, level, dataDate, dataTime, stepRange,
       latitudes[i] AS latitude, longitudes[i] AS longitude, "values"[i] AS value
FROM (SELECT *, unnest(range(1, least(len(latitudes), len(longitudes), len("values")) + 1)) AS i
      FROM grid_messages
      WHERE decode_error IS NULL AND latitudes IS NOT NULL AND longitudes IS NOT NULL AND "values" IS NOT NULL)"""

GRID_DECODE_REPORT_SQL = """
WITH f AS (
  SELECT path, min(message_no) FILTER (WHERE decode_error IS NOT NULL) AS failed_at FROM grid_messages GROUP BY path
)
SELECT f.path,
       count(*) FILTER (WHERE m.decode_error IS NULL AND (f.failed_at IS NULL OR m.message_no < f.failed_at)) AS n_kept,
       any_value(f.failed_at) AS failed_at,
       count(*) FILTER (WHERE f.failed_at IS NOT NULL AND m.message_no > f.failed_at) AS n_lost_after,
       min(m.decode_error) FILTER (WHERE m.message_no = f.failed_at) AS error
FROM grid_messages m JOIN f USING (path) GROUP BY f.path"""

_BUILD_HISTORY_SQL = """
WITH f AS (
  SELECT path, min(message_no) FILTER (WHERE decode_error IS NOT NULL) AS failed_at FROM grid_messages GROUP BY path
), ranks AS (
  SELECT path, row_number() OVER (ORDER BY path) AS path_rank FROM (SELECT DISTINCT path FROM grid_messages)
), kept AS (
  SELECT m.* FROM grid_messages m JOIN f USING (path)
  WHERE m.decode_error IS NULL AND (f.failed_at IS NULL OR m.message_no < f.failed_at)
    AND latitudes IS NOT NULL AND longitudes IS NOT NULL AND "values" IS NOT NULL
), pts AS (
  SELECT *, unnest(range(1, least(len(latitudes), len(longitudes), len("values")) + 1)) AS i FROM kept
), long AS (
  SELECT epoch(make_date(dataDate // 10000, (dataDate // 100) % 100, dataDate % 100))::BIGINT
           + (dataTime // 100) * 3600 + (dataTime % 100) * 60
           + CAST(string_split(stepRange, '-')[-1] AS BIGINT) * 3600 + {shift} AS date_unix,
         latitudes[i] AS latitude, longitudes[i] AS longitude, "values"[i] AS value,
         CASE WHEN level IS NOT NULL AND level <> 0
              THEN (CASE shortName WHEN '10u' THEN 'u10' WHEN '10v' THEN 'v10' WHEN '2t' THEN 't2m' ELSE shortName END)
                   || '_level_' || CAST(level AS VARCHAR)
              ELSE (CASE shortName WHEN '10u' THEN 'u10' WHEN '10v' THEN 'v10' WHEN '2t' THEN 't2m' ELSE shortName END)
         END AS variable,
         r.path_rank * 2147483648 + message_no AS ord
  FROM pts JOIN ranks r USING (path)
)
SELECT date_unix, latitude, longitude,
       arg_max_null(value, ord) FILTER (WHERE variable = 'u10') AS u10,
       arg_max_null(value, ord) FILTER (WHERE variable = 'v10') AS v10,
       arg_max_null(value, ord) FILTER (WHERE variable = 't2m') AS t2m,
       arg_max_null(value, ord) FILTER (WHERE variable = 'msl') AS msl,
       arg_max_null(value, ord) FILTER (WHERE variable = 'sp') AS sp,
       arg_max_null(value, ord) FILTER (WHERE variable = 'ssrd') AS ssrd,
       arg_max_null(value, ord) FILTER (WHERE variable = 'tcc') AS tcc,
       arg_max_null(value, ord) FILTER (WHERE variable = 'q_level_1000') AS q_level_1000
FROM long
GROUP BY date_unix, latitude, longitude"""

BUILD_HISTORY_SQL = _BUILD_HISTORY_SQL.format(shift=0)
BUILD_HISTORY_COMPAT_SQL = _BUILD_HISTORY_SQL.format(shift=3600)

HISTORY_UPSERT_SQL = "WITH new AS (" + BUILD_HISTORY_SQL + """)
SELECT o.date_unix, o.latitude, o.longitude, o.u10, o.v10, o.t2m, o.msl, o.sp, o.ssrd, o.tcc,
       CAST(NULL AS DOUBLE) AS q_level_1000
FROM reanalysis_hourly o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.date_unix = o.date_unix AND n.latitude = o.latitude
                  AND n.longitude = o.longitude)
UNION ALL
SELECT * FROM new"""

HISTORY_CSV_ROUNDTRIP_SQL = "SELECT * FROM reanalysis_hourly"
