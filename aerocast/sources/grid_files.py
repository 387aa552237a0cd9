"""Grid files in a landing folder: listing, and decoding into one row per message.

Decoding runs one file per task through ``mapInPandas`` with a pluggable decoder. A decoder takes a
file's bytes and yields message dicts (shortName, level, dataDate, dataTime, stepRange, latitudes,
longitudes, values) in file order; raising ends the file there, keeping what it yielded before. The
GRIB decoder needs the optional ``eccodes`` package; ``arrow_message_decoder`` reads message files
that were already decoded into Arrow IPC streams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("path string, message_no int, shortName string, level int, dataDate int, dataTime int, "
                  "stepRange string, latitudes array<double>, longitudes array<double>, `values` array<double>, "
                  "decode_error string")
MESSAGE_FIELDS = ["shortName", "level", "dataDate", "dataTime", "stepRange", "latitudes", "longitudes", "values"]

Decoder = Callable[[bytes], Iterator[dict]]


def list_grid_files(spark: SparkSession, root: str, suffix: str = ".grib") -> DataFrame:
    """Every regular file under ``root``, at any depth, whose name ends with ``suffix`` (case-sensitive).

    Only the file status is read, never the contents. ``path`` is the full location.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{suffix}").load(root))
    return files.select("path", "length", "modificationTime").where(F.col("path").endswith(suffix))


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"


def relative_paths(files: DataFrame, root: str) -> DataFrame:
    """``path`` made relative to ``root``, with '/' separators and no scheme."""
    import re
    base = re.sub(_SCHEME, "", root).lstrip("/").rstrip("/") + "/"
    plain = F.regexp_replace(F.regexp_replace(F.col("path"), _SCHEME, ""), "^/+", "")
    return files.select(F.when(plain.startswith(base), F.substring(plain, len(base) + 1, 1 << 30)).alias("path"))


def eccodes_decoder(content: bytes) -> Iterator[dict]:
    """Decode GRIB messages with ecCodes (optional dependency)."""
    import eccodes  # imported here so the package works without it
    import io
    stream = io.BytesIO(content)
    while True:
        handle = eccodes.codes_grib_new_from_file(stream)
        if handle is None:
            return
        try:
            lats = eccodes.codes_get_array(handle, "latitudes")
            lons = eccodes.codes_get_array(handle, "longitudes")
            vals = eccodes.codes_get_values(handle)
            yield {"shortName": eccodes.codes_get(handle, "shortName"), "level": eccodes.codes_get(handle, "level"),
                   "dataDate": eccodes.codes_get(handle, "dataDate"), "dataTime": eccodes.codes_get(handle, "dataTime"),
                   "stepRange": eccodes.codes_get(handle, "stepRange"), "latitudes": list(lats),
                   "longitudes": list(lons), "values": list(vals)}
        finally:
            eccodes.codes_release(handle)


def arrow_message_decoder(content: bytes) -> Iterator[dict]:
    """Messages from an Arrow IPC stream of already-decoded messages (one record per message)."""
    import pyarrow as pa
    reader = pa.ipc.open_stream(pa.py_buffer(content))
    for batch in reader:
        yield from batch.to_pylist()


MESSAGES_PER_BATCH = 16


def scan_grid_messages(spark: SparkSession, root: str, decoder: Decoder = eccodes_decoder,
                       suffix: str = ".grib") -> DataFrame:
    """One row per decoded message of every grid file under ``root``, in file order.

    A file whose decoding fails gives its earlier messages and then one row carrying ``decode_error``
    (other fields null); nothing after it. Grid files are not splittable, so the binary scan already
    places each large file in a task of its own and the decode runs where the bytes were read (no
    shuffle of file contents); decoded messages are handed back a few at a time, so a task never
    holds a whole decoded file.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{suffix}").load(root).select("path", "content"))
    fields = list(MESSAGE_FIELDS)
    per_batch = MESSAGES_PER_BATCH

    def decode(batches):
        import pandas as pd
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                out, n = [], 0
                try:
                    for msg in decoder(bytes(content)):
                        n += 1
                        out.append({"path": path, "message_no": n, **{f: msg.get(f) for f in fields},
                                    "decode_error": None})
                        if len(out) >= per_batch:
                            yield pd.DataFrame(out)
                            out = []
                except Exception as exc:  # a decode error ends the file
                    out.append({"path": path, "message_no": n + 1, **{f: None for f in fields},
                                "decode_error": f"{type(exc).__name__}: {exc}"})
                if out:
                    yield pd.DataFrame(out)

    return files.mapInPandas(decode, MESSAGE_SCHEMA)
