"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Sets that are equal count once. Each of several independent trees branches
the documents by minwise tokens of their sets, chosen anew on every level: similar sets mostly choose the same token and
stay together. A node with few documents is compared exhaustively, by sketches of the sets; a larger one branches
again. What still is large after the last level shares so many tokens that it counts as similar as a whole.
Documents as alike as asked for choose the same token with that probability on every level. From this follows how many
trees it takes until they meet in one almost surely, even if their node stays large on all levels.

The pairs found so only say which documents may belong together. Within these groups the full sets are compared, and only
that decides. A group too large for one task is dealt out in blocks, each with the same few leaders, which tie
together what the blocks find; documents left outside the group's largest component then meet every block.

Null texts, and those without words, have an empty set and are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.components import _through, columns, connected
from aerocast.llm.shingles import mix, shingle_sets
from aerocast.sources.tables import read_table

RECALL = 0.999      # least probability that two documents which are just alike enough meet in a tree
LEVELS = 4
TOKENS = 64         # minwise tokens of a sketch
NODE = 256          # documents of a node that are compared with one another
BLOCK = 512         # documents of a group that are compared with one another
LEADERS = 8
DOUBT = 0.2         # a sketch misses the true similarity by less, but for one pair in many thousands
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def trees(similarity: float) -> int:
    """How many trees it takes for ``RECALL``, as far as a sketch has tokens for them."""
    apart = 1 - similarity ** LEVELS
    return min(TOKENS // LEVELS, math.ceil(math.log(1 - RECALL) / math.log(apart))) if apart > 0 else 1


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """Per document: size and key of its shingle set, and its minwise tokens."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets, n = shingle_sets([(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()], words)
                starts, some = np.cumsum(n) - n, n > 0
                tokens = np.zeros((len(n), len(_SEEDS)), np.int32)
                keys = np.zeros(len(n), np.uint64)
                if some.any():
                    keys[some] = np.add.reduceat(mix(sets), starts[some])
                    for k, seed in enumerate(_SEEDS):
                        tokens[some, k] = (np.minimum.reduceat(sets * seed, starts[some]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n), pa.array(keys.view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(tokens.ravel()), len(_SEEDS)).cast(pa.list_(pa.int32()))],
                    ["doc_id", "n_shingles", "set_key", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key long, tokens array<int>")


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches in which equal keys follow each other."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        own = batch[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((own[1:] != own[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        if rest and (rest[-1][keys].to_numpy()[-1] != own[0]).any():
            yield pd.concat(rest)
            rest = []
        for a, b in zip(cuts, cuts[1:]):
            if b < len(batch):
                yield pd.concat([*rest, batch.iloc[a:b]]) if rest else batch.iloc[a:b]
                rest = []
            else:
                rest.append(batch.iloc[a:b])
    if rest:
        yield pd.concat(rest)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected to."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, root, len(linked)).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def possible_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that connect all sets (id, tokens) which may be ``similarity`` alike or more."""
    share = TOKENS * max(similarity - DOUBT, 0.0)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for node in _groups(batches, ["node"]):
            short = np.frombuffer(b"".join(node["short"]), np.uint8).reshape(len(node), -1)
            ids = node["id"].to_numpy()
            root = _roots((short[:, None] == short[None]).sum(axis=2) >= share)
            away = root != np.arange(len(root))
            a.append(ids[away])
            b.append(ids[root[away]])
            if len(a) >= 4096:
                yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
                a, b = [], []
        if a:
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    @F.pandas_udf("binary")
    def low_bytes(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: np.asarray(t, np.int32).astype(np.uint8).tobytes())

    nodes = sets.select("id", low_bytes("tokens").alias("short"), F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(trees(similarity) - 1)), lambda t: F.slice("tokens", t * LEVELS + 1, LEVELS))).alias("tree", "path")
    ).withColumn("node", F.col("tree").cast("long"))
    edges = None
    for level in range(LEVELS):
        nodes = nodes.withColumn("node", F.xxhash64("node", F.col("path")[level]))
        size = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
        nodes = _through(nodes.drop("n", "first").join(size, "node"), "path-nodes")
        found = nodes.where(F.col("n") <= NODE).select("node", "id", "short").repartition("node").sortWithinPartitions(
            "node", "id").mapInPandas(compare, "a long, b long")
        edges = found if edges is None else edges.union(found)
        nodes = nodes.where(F.col("n") > NODE)
        if nodes.isEmpty():
            return edges
    return edges.union(nodes.select("id", "first"))


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections between the sets of ``a`` and those of ``b``."""
    if len(a) * len(b) <= 16:
        return np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in b] for x in a]).reshape(len(a), len(b))
    items, place, times = np.unique(np.concatenate(a + b), return_inverse=True, return_counts=True)
    order = np.cumsum(times > 1) - 1            # only shared items matter
    shared = (times > 1)[place]
    column = order[place][shared]
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in a + b])[shared]
    out = np.zeros((len(a), len(b)), np.float32)
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    step = max(1, (1 << 23) // (len(a) + len(b)))
    for at in range(0, int(times.size and (times > 1).sum()), step):
        lo, hi = np.searchsorted(column, [at, at + step])
        has = np.zeros((len(a) + len(b), step), np.float32)
        has[row[lo:hi], column[lo:hi] - at] = 1
        out += has[:len(a)] @ has[len(a):].T
    return out


def _linked(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    common = _common(a, b).astype(np.int64)
    union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - common
    return 100 * common >= percent * union


def _sets(texts: pd.Series, words: int) -> list[np.ndarray]:
    sets, n = shingle_sets([(t or "").encode("utf-8", "replace") for t in texts], words)
    return np.split(sets, np.cumsum(n)[:-1])


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link ``documents`` (doc_id, text) whose shingle sets share ``percent`` of their union or more.

    Returns per document doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept, true for
    that document. Rows that repeat a doc_id are reported alike.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    known = _through(sketches(texts, words), "sketches")
    some = known.where("n_shingles > 0")
    classes = some.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id"), F.min_by("tokens", "doc_id").alias("tokens"))
    group_of = connected(possible_links(classes.select("id", "tokens"), percent / 100))

    size = group_of.groupBy(F.col("component").alias("grp")).agg(F.count("*").alias("n"))
    members = group_of.select("id", F.col("component").alias("grp")).join(size, "grp").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    # A document's place in its group; the leaders of a large group are those whose hash is low enough.
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks").cast("long")).cast("int")).withColumn(
        "leads", (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < LEADERS))
    members = _through(members.hint("merge").join(texts.withColumnRenamed("doc_id", "id"), "id"), "group-texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _groups(batches, ["grp", "at"]):
            ids, sets = block["id"].to_numpy(), _sets(block["text"], words)
            yield pd.DataFrame({"a": ids, "b": ids[_roots(_linked(sets, sets, percent))]})

    placed = members.select("grp", "id", "text", F.explode(F.when(
        F.col("leads"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))).alias("at"))
    links = _through(placed.repartition("grp", "at").sortWithinPartitions("grp", "at", "id").mapInPandas(
        compare, "a long, b long"), "links")

    linked = connected(links)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        linked = connected(linked.toDF("a", "b").union(_outside_links(large, linked, words, percent)))
    same = classes.select("set_key", "n_shingles", "id").join(linked, "id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return known.drop("tokens").join(same, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def _outside_links(large: DataFrame, linked: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the documents of large groups that lie outside the group's largest component and all others."""
    known = large.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = known.groupBy("grp", "component").count().groupBy("grp").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    columns = ["grp", "id", "component", "text"]
    asked = known.join(largest, "grp").where("component <> main").select(*columns, F.col("block").alias("chunk"), F.explode(every).alias("at"))
    filled = asked.select("grp", "chunk").distinct()
    others = known.join(filled, "grp").select(  # new names, so that neither table's columns are taken for the other's
        F.col("grp").alias("of"), F.col("chunk").alias("with"), F.col("block").alias("own"),
        F.col("component").alias("to"), F.col("text").alias("words"))

    def compare(outside: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if outside.empty or block.empty:
            return pd.DataFrame({"a": [], "b": []})
        found = _linked(_sets(outside["text"], words), _sets(block["words"], words), percent)
        pairs = pd.DataFrame({"a": outside["id"].to_numpy()[np.nonzero(found)[0]],
                              "b": block["to"].to_numpy()[np.nonzero(found)[1]]})
        return pairs.drop_duplicates()  # one edge to each component is enough

    return asked.groupBy("grp", "chunk", "at").cogroup(others.groupBy("of", "with", "own")).applyInPandas(compare, "a long, b long")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the corpus: three-word shingles, 85 percent of the union."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), words=3, percent=85)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, as it came: five-word shingles, 80 percent of the union.

    Documents without a doc_id are all kept, and no other document goes because of them.
    """
    kept = near_duplicates(docs.where("doc_id is not null")).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*columns(docs)).union(docs.where("doc_id is null"))
