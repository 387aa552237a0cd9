"""Applying the same input twice to a stored table changes nothing."""

import math
import os

import pytest

from aerocast.operators import grids, serving
from aerocast.sources import history_store, tables
from aerocast.sources.serving import read_serving, upsert_serving


def _rows(df):
    """Rows as comparable tuples (NaN, which never equals itself, becomes a marker)."""
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_history_merge_twice_equals_once(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    store = str(tmp_path / "history")
    history_store.write_history(tables.read_table(spark, d, "reanalysis_hourly"), store)
    new = grids.build_history(tables.grid_messages(spark, d))
    history_store.merge_history(spark, store, new)
    once = _rows(history_store.read_history(spark, store))
    history_store.merge_history(spark, store, new)
    assert _rows(history_store.read_history(spark, store)) == once


def test_serving_upsert_twice_equals_once(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    table = str(tmp_path / "current")
    rows = serving.current_table_rows(tables.observation_topic(spark, d))
    upsert_serving(rows, table, ["city", "date_unix"])
    once = _rows(read_serving(spark, table))
    upsert_serving(rows, table, ["city", "date_unix"])
    assert _rows(read_serving(spark, table)) == once
    assert len(once) == rows.count()


def test_upserts_read_only_what_they_touch(spark, tmp_path):
    """Files of untouched dates and months are broken here: reading them would fail."""
    def rows(*times):
        return spark.createDataFrame([(t, 1.0, 2.0, "Rome", t) for t in times],
                                     "date_unix long, latitude double, longitude double, city string, offset long")

    other = 90 * 86400
    table, store = str(tmp_path / "current"), str(tmp_path / "history")
    upsert_serving(rows(0, other), table, ["city", "date_unix"])
    history_store.write_history(rows(0, other).drop("city", "offset"), store)
    for folder in (os.path.join(table, "date=1970-04-01"), os.path.join(store, "month=197004")):
        for name in os.listdir(folder):
            if name.endswith(".parquet") and not name.startswith("."):
                with open(os.path.join(folder, name), "r+b") as f:
                    f.seek(4)
                    f.write(b"\xff" * 40)  # damages the values, not the footer
    upsert_serving(rows(0, 60), table, ["city", "date_unix"])
    history_store.merge_history(spark, store, rows(0, 60).drop("city", "offset"))
    assert read_serving(spark, table).where("date = '1970-01-01'").count() == 2
    assert spark.read.parquet(store).where("month = 197001").count() == 2
    for whole in (read_serving(spark, table), spark.read.parquet(store)):
        with pytest.raises(Exception, match="(?i)read|checksum"):
            whole.collect()
