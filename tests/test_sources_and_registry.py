"""Payload validation, the station registry, file round trips and grid files, on rows built here."""

import datetime
import math
import os

from pyspark.sql import functions as F

from aerocast.operators import observations as obs
from aerocast.operators import stations as st
from aerocast.operators.numbering import number_rows
from aerocast.sources.grid_files import arrow_message_decoder, list_grid_files, relative_paths, scan_grid_messages
from aerocast.sources.history_csv import read_history_csv, write_history_csv
from aerocast.sources.registry import load_registry, save_registry
from aerocast.sources.topics import read_topic, write_topic

PAYLOAD_DDL = "payload_id long, station_id long, received_at timestamp, body string"
GOOD = ('{"coord":{"lon":6.1,"lat":45.9},"wind":{"speed":5.5,"deg":170},"main":{"temp":286.1,"sea_level":1015,'
        '"grnd_level":966,"humidity":51},"clouds":{"all":40},"rain":{"1h":0.5},"dt":1731942053,"timezone":3600,'
        '"name":"X","extra":[1,2]}')


def _payloads(spark, bodies):
    # Bodies are made up for the test: API-like responses, broken ones and error replies.
    t = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 10 + i % 2, t, b) for i, b in enumerate(bodies)], PAYLOAD_DDL)


def test_payload_status(spark):
    bodies = [GOOD, "", "  ", "{}", "{ }", '{"coord":{"lon":6.1,', "[1,2]", '"text"',
              '{"cod":"429","message":"quota"}', GOOD.replace('"lat":45.9', '"lat":"45.9"'),
              GOOD.replace('"dt":1731942053,', ''), GOOD.replace('"humidity":51', '"humidity":null')]
    rows = {r["payload_id"]: (r["status"], r["field"]) for r in obs.validation_report(_payloads(spark, bodies)).collect()}
    assert rows == {0: ("ok", None), 1: ("empty", None), 2: ("empty", None), 3: ("empty", None), 4: ("empty", None),
                    5: ("malformed", None), 6: ("malformed", None), 7: ("malformed", None),
                    8: ("missing", "coord.lon"), 9: ("missing", "coord.lat"), 10: ("missing", "dt"),
                    11: ("missing", "main.humidity")}


def test_payload_copies_count_once_and_normalize(spark):
    df = _payloads(spark, [GOOD]).unionByName(_payloads(spark, [GOOD]))
    n = obs.normalize(obs.extracted(df)).collect()
    assert len(n) == 1
    r = n[0]
    assert (r["msl"], r["sp"], r["tcc"], r["tp"]) == (101500.0, 96600.0, 0.4, 0.5)
    assert r["acquisition_timestamp"] == "2024-11-18T15:00:53" and r["ssrd"] >= 0


def _registry(spark):
    # Stations made up for the test: repeated names with case, space and accent variants.
    rows = [(1, 0, "Borgo Saggio", "IT", 45.9, 6.1, 412.0), (2, 1, " Borgo Saggio", "IT", 45.8, 6.2, None),
            (3, 2, "BORGO SAGGIO", "it", None, None, None), (4, 3, "Borgo Saggio", None, 45.7, 6.0, 10.0),
            (5, 4, None, None, 45.0, 6.5, 1.0), (9, 5, "Ünterdorf", "AT", 46.0, 6.3, 700.0)]
    return spark.createDataFrame(rows, st.REGISTRY_SCHEMA)


def test_station_edits(spark):
    reg = _registry(spark)
    kept = [r["station_id"] for r in st.remove_stations(reg, "Borgo Saggio").orderBy("seq").collect()]
    assert kept == [2, 3, 5, 9]
    assert st.remove_stations(st.remove_stations(reg, "Borgo Saggio"), "Borgo Saggio").count() == 4
    assert st.remove_stations(reg, ["Borgo Saggio", "Ünterdorf", None]).count() == 3
    assert [r["station_id"] for r in st.find_station(reg, "Borgo Saggio").collect()] == [1]
    assert st.find_station(reg, None).count() == 0 and st.find_station(reg, "nowhere").count() == 0
    added = st.add_station(spark, reg, "Borgo Saggio", "IT", 45.92, 6.11, 410.0).orderBy("seq").collect()
    assert len(added) == 7 and added[-1]["station_id"] == 10 and added[-1]["seq"] == 6
    assert [r["seq"] for r in st.list_stations(reg).collect()] == list(range(6))


def test_station_bounds(spark):
    b = st.bounds(_registry(spark)).first()
    assert (b["min_latitude"], b["max_latitude"], b["min_longitude"], b["max_longitude"], b["n_stations"]) == \
        (45.0, 46.0, 6.0, 6.5, 6)
    e = st.bounds(spark.createDataFrame([], st.REGISTRY_SCHEMA)).first()
    assert tuple(e) == (0.0, 0.0, 0.0, 0.0, 0)


def test_registry_file_round_trip(spark, tmp_path):
    reg = _registry(spark)
    folder = str(tmp_path / "registry")
    save_registry(reg, folder)
    save_registry(reg, folder)
    files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert len(files) == 1
    back = sorted(tuple(r) for r in load_registry(spark, folder).collect())
    assert back == sorted(tuple(r) for r in reg.collect())
    assert load_registry(spark, str(tmp_path / "missing")).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.json").write_text('{"name": "not an array"}')
    assert load_registry(spark, str(tmp_path / "bad")).count() == 0


def test_history_csv_is_exact(spark, tmp_path):
    rows = [(1704067200, 45.75, 6.0, 0.1 + 0.2, -1e-300, float("nan"), None, 1.0 / 3.0, 5e-324, 1.7976931348623157e308)]
    ddl = ("date_unix long, latitude double, longitude double, u10 double, v10 double, t2m double, msl double, "
           "sp double, ssrd double, tcc double")
    df = spark.createDataFrame(rows * 2, ddl)
    folder = str(tmp_path / "csv")
    write_history_csv(df.select("tcc", *[c for c in df.columns if c != "tcc"]), folder)
    back = read_history_csv(spark, folder).collect()
    assert len(back) == 2
    for r in back:
        for c, v in zip(df.columns, rows[0]):
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(r[c])
            else:
                assert r[c] == v


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 37 % 1000).alias("k"))
    out = number_rows(df, ["k"], start=5).collect()
    assert sorted((r["row_no"], r["k"]) for r in out) == [(i + 5, i) for i in range(1000)]


def test_topic_round_trip(spark, tmp_path):
    recs = spark.createDataFrame([(i, None if i % 3 == 0 else f"k{i}", "x" * (i * 500)) for i in range(20)],
                                 "o long, key string, value string")
    folder = str(tmp_path / "topic")
    write_topic(recs.select("o", "key", "value"), folder, order=["o"])
    write_topic(recs.select("o", "key", "value").limit(2), folder, order=["o"])
    back = read_topic(spark, folder).collect()
    assert sorted(r["offset"] for r in back) == list(range(22))
    first = {r["offset"]: (r["key"], r["value"]) for r in back if r["offset"] < 20}
    assert [first[i] for i in range(20)] == [(None if i % 3 == 0 else f"k{i}", "x" * (i * 500)) for i in range(20)]


def test_grid_file_listing(spark, tmp_path):
    root = tmp_path / "landing"
    for rel in ["a/2024/x.grib", "a/.hidden/y.grib", "b/z.grib", "b/z.grib.idx", "b/z.GRIB", "b/z.txt"]:
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(b"GRIB")
    (root / "c" / "x.grib").mkdir(parents=True)
    got = sorted(r["path"] for r in relative_paths(list_grid_files(spark, str(root)), str(root)).collect())
    assert "a/2024/x.grib" in got and "b/z.grib" in got
    assert not any(g.endswith((".idx", ".GRIB", ".txt")) for g in got)


def test_grid_message_scan_stops_at_error(spark, tmp_path):
    import pyarrow as pa
    schema = pa.schema([("shortName", pa.string()), ("level", pa.int32()), ("dataDate", pa.int32()),
                        ("dataTime", pa.int32()), ("stepRange", pa.string()), ("latitudes", pa.list_(pa.float64())),
                        ("longitudes", pa.list_(pa.float64())), ("values", pa.list_(pa.float64()))])
    msgs = [{"shortName": n, "level": 0, "dataDate": 20240101, "dataTime": 0, "stepRange": "0",
             "latitudes": [45.0], "longitudes": [6.0], "values": [float(i)]} for i, n in enumerate(["2t", "msl", "sp"])]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as w:
        for m in msgs:
            w.write_batch(pa.RecordBatch.from_pylist([m], schema=schema))
    data = sink.getvalue().to_pybytes()
    (tmp_path / "good.grib").write_bytes(data)
    (tmp_path / "bad.grib").write_bytes(data[:-40])
    rows = scan_grid_messages(spark, str(tmp_path), decoder=arrow_message_decoder).collect()
    good = sorted((r["message_no"], r["shortName"]) for r in rows if r["path"].endswith("good.grib"))
    assert good == [(1, "2t"), (2, "msl"), (3, "sp")]
    bad = sorted((r["message_no"], r["shortName"], r["decode_error"] is not None) for r in rows
                 if r["path"].endswith("bad.grib"))
    assert bad[-1][2] and all(not b[2] for b in bad[:-1]) and len(bad) <= 3


def test_rejects_keep_bodies_once(spark):
    bodies = [GOOD, "", "{}", '{"coord":', '{"cod":"429"}']
    df = _payloads(spark, bodies).unionByName(_payloads(spark, bodies))
    rej = {r["payload_id"]: (r["body"], r["status"], r["field"]) for r in obs.rejects(df).collect()}
    assert rej == {1: ("", "empty", None), 2: ("{}", "empty", None), 3: ('{"coord":', "malformed", None),
                   4: ('{"cod":"429"}', "missing", "coord.lon")}
