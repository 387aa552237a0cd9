"""A dataset manifest: a tree of digests over all rows, and each row's proof of belonging to it.

Rows are leaves. Within a group they stand in a given order, and every 16 neighbours are digested together until one node
is left; the groups' last nodes form another such tree, whose last node, the root, stands for the whole dataset. With the
digests beside its way up, a row can be checked against the root without reading any other row.

Every node is labelled with the interval of leaf ranks that it covers. A node's parent is the one whose interval contains
its own; both are looked up in the same bucket of that level, so no join compares more than one run of nodes. What is left
of the parent's interval without the node's own belongs to its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.components import _through
from aerocast.operators.numbering import number_within
from aerocast.sources.tables import read_table

FANOUT = 16
_STEP = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.concat_ws("", F.transform(nodes, lambda c: c["digest"]))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, level by level: tree, n (its leaves), lo and hi (those covered), digest, children."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels, width = [leaves], 1
    while width < most:
        width *= FANOUT
        runs = levels[-1].where("hi - lo < n").groupBy("tree", "n", F.expr(f"lo div {width}").alias("bucket")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"),
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))  # a run has 16 at most
        levels.append(_through(runs.drop("bucket").withColumn("digest", F.sha2(_joined(F.col("children")), 256)), "manifest-level"))
    return levels


def _ways_up(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with subroot, root and path; ``tops`` holds these for the last node of each tree."""
    known = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level].join(tops, "tree").where("hi - lo = n")
        if known is not None:
            bucket = F.expr(f"lo div {FANOUT ** (level + 1)}")
            parents = known.select("tree", bucket.alias("bucket"), F.col("lo").alias("first"), F.col("hi").alias("last"),
                                   F.col("children").alias("run"), "subroot", "root", F.col("path").alias("above"))
            below = levels[level].where("hi - lo < n").withColumn("bucket", bucket).join(parents, ["tree", "bucket"]).where(
                "first <= lo and hi <= last")
            step = F.struct(_joined(F.filter("run", lambda c: c["hi"] <= F.col("lo"))).alias("before"),
                            _joined(F.filter("run", lambda c: c["lo"] >= F.col("hi"))).alias("after"))
            nodes = nodes.unionByName(below.withColumn("path", F.concat(F.array(step), "above")).select(*nodes.columns))
        known = nodes
    return known


def proofs(rows: DataFrame, order: list[str]) -> DataFrame:
    """The tree over ``rows`` (tree: a group's name, not null; digest), whose leaves follow ``order`` within their group.

    Returns the rows with subroot, root and path: per level from the leaf to the root, the digests before and after the
    node within its run. Groups follow each other by name. Rows equal in ``order`` stand in the order of their digests.
    """
    ranked = number_within(_through(rows, "manifest-leaves"), ["tree"], [*order, "digest"], "hi")
    sizes = rows.groupBy("tree").agg(F.count("*").alias("n"))
    levels = _levels(_through(ranked.withColumn("lo", F.col("hi") - 1).join(sizes, "tree"), "manifest-ranks"))
    groups = None
    for nodes in levels:
        done = nodes.where("hi - lo = n").select(F.col("tree").alias("name"), "digest")
        groups = done if groups is None else groups.union(done)
    groups = groups.withColumn("tree", F.lit("all"))
    groups = number_within(groups, ["tree"], ["name"], "hi").withColumn("lo", F.col("hi") - 1)
    upper = _levels(_through(groups.join(groups.groupBy("tree").agg(F.count("*").alias("n")), "tree"), "manifest-groups"))
    top = upper[-1].where("hi - lo = n").select(
        "tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_STEP).alias("path"))
    tops = _ways_up(upper, top).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _ways_up(levels, _through(tops, "manifest-tops")).drop("tree", "n", "lo", "hi")


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on the way from a leaf to the root."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.concat(s["before"], s["after"]))), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus manifest, one tree per source, and a trial of it: every fifth document's text is lower-cased afterwards.

    Documents without a source form a group of their own, before all others.
    """
    documents = read_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    columns = ["doc_id", "source", "lang", "n_chars"]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*columns, F.translate("text", upper, upper.lower())))
    rows = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("tree"), row_digest(*columns, "text").alias("digest"),
        altered.alias("altered"))
    root = folded(F.coalesce("altered", "digest"), F.col("path"))
    return proofs(rows, ["doc_id"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
