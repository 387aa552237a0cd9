"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.session import run_folder


def columns(table: DataFrame) -> list[Column]:
    """All columns of a table, whatever their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in table.columns]


def _through(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: a short lineage, and nothing lost with an executor."""
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _are_stars(edges: DataFrame) -> bool:
    """Whether each larger vertex of ``edges`` has one edge, and none of the smaller ones leads on."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")).select("end.*")
    most = ends.groupBy("id").agg((F.sum("up") + F.max("down")).alias("n"), F.max("up").alias("up")).where("up > 0").agg(F.max("n")).first()[0]
    return most is None or most == 1


def connected(edges: DataFrame) -> DataFrame:
    """Each vertex of ``edges`` (a long, b long) with the smallest vertex it is connected to: (id, component).

    Stars are merged in turn: every vertex hands its larger neighbours, then its smaller ones, to the smallest vertex it
    knows, until each component is one star. A vertex's neighbours are never gathered; minima are, by aggregation. The
    minima are as many as the vertices, so they are merged with the edges where they are, not sent through the driver.
    """
    edges = _through(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = _through(smaller, "components")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
